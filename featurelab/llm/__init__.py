"""Text and vector jobs for preparing training data of language models."""
