"""Token counts of texts and prefixes against the tokenizer itself."""

import os

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from featurelab.llm.packing import pack_documents
from featurelab.llm.prefix_tokens import count_tokens, prefix_of_tokens, tokens_of_prefix

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def odd_texts() -> list[str | None]:
    """Made up for the test: signs, marks and special strings that tokenizers treat in ways of their own."""
    draw = np.random.default_rng(4)
    signs = list("ab'sreltvmdEé \t\x1c\x85<|>endoftext!?12ßÅ") + ["́", "Σ", "ᄀ", "ᅡ", "한", "\U0001f602", "<|endoftext|>"]
    made = ["".join(draw.choice(signs, draw.integers(1, 30))) for _ in range(300)]
    return [None, "", "  ", "it's they're 're 'll", "foo<|startoftext|>bar!<|end", "x" * 300, "word " * 3000, *made]


def test_every_prefix_counts_like_the_tokenizer(spark, tokenizer, tokenizer_file):
    texts = odd_texts()
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "id long, text string"), tokenizer_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text, found = row["text"] or "", row["tokens"]
        assert (found["n_bytes"], found["n_tokens"]) == (len(text.encode()), len(tokenizer.encode(text, add_special_tokens=False).ids))
        totals = np.cumsum(np.frombuffer(found["steps"], np.int8), dtype=int)
        for end in range(1, min(len(text), 40)):
            if regex.match(r"\X", text[end - 1 :]).end() == 1:  # not inside a letter with marks
                assert totals[end - 1] == len(tokenizer.encode(text[:end], add_special_tokens=False).ids)


def test_budgets_are_answered_from_stored_counts(spark, tokenizer_file):
    rows = [("some words about a river in the north", 3), ("", 5), (None, 1), ("one", None), ("one two", 0)]
    counted = count_tokens(spark.createDataFrame(rows, "text string, budget int"), tokenizer_file).select("text", "budget", "tokens.steps")
    cut = counted.withColumn("upto", prefix_of_tokens(F.col("steps"), F.col("budget")))
    found = cut.withColumn("n", tokens_of_prefix(F.col("steps"), F.col("upto"))).collect()
    assert [(r["upto"], r["n"]) for r in found] == [(len("some words about "), 3), (0, 0), (0, 0), (None, None), (0, 0)]


def test_packed_ids_are_those_of_the_tokenizer(spark, tokenizer, tokenizer_file):
    import zlib

    texts = odd_texts()
    found = pack_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), tokenizer_file, size=1 << 15).toPandas()
    for piece in found.itertuples():
        ids = [*tokenizer.encode(texts[piece.doc_id] or "", add_special_tokens=False).ids, 1][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert found.groupby("doc_id")["length"].sum().eq(found.groupby("doc_id")["doc_tokens"].first()).all()
