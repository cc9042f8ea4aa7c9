"""What a tokenizer says of each word, remembered between texts.

Tokenizers that drop white space treat each word on its own, and most words of a text were seen before.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache
from unicodedata import is_normalized

import regex

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # characters with the Unicode property White_Space
WORDS = re.compile(f"[^{WHITE}]+")
ALSO_SPLIT = re.compile("[\x1c-\x1f]")  # str.split takes these for white space, Unicode does not
ALIKE = "\u0530"  # below it Python and tokenizers agree on letters and on lower case, but for the capital sigma
# byte-level vocabularies show a byte that is no printable character as one from U+0100 on
_hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SYMBOLS = {b: 256 + n for n, b in enumerate(_hidden)}


def split_words(text: str) -> list[str]:
    """The parts of a text between white space."""
    return WORDS.findall(text) if ALSO_SPLIT.search(text) else text.split()


class WordMemory(dict):
    """Results as bytes for the words seen lately; subclasses say how to find one. Long words are not kept."""

    most_words, longest = 500_000, 64

    def __init__(self) -> None:
        super().__init__()
        self.older: dict[str, bytes] = {}

    def find(self, word: str) -> bytes:
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.find(word)
        if len(word) <= self.longest:
            self[word] = found
        return found

    def make_room(self) -> None:
        """Forget the words that were not seen since the last time the memory was full."""
        if len(self) > self.most_words:
            self.older = dict(self)
            self.clear()

    def of_text(self, text: str) -> bytes:
        """The results of all words of a text, one after the other."""
        self.make_room()
        return b"".join(map(self.__getitem__, split_words(text)))


class WordReader:
    """A tokenizer that drops white space, puts text in lower case and then splits it by a pattern."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.spec = json.loads(self.tokenizer.to_str())
        self.split = regex.compile(self.spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = re.compile("|".join(re.escape(t["content"]) for t in self.spec["added_tokens"]) or r"(?!)")

    def parts(self, word: str) -> list[str] | None:
        """The parts that are encoded alone, as long as each character of the word is one of theirs; else None."""
        if word.isalpha() and word.isascii():
            return [word.lower()]
        if ALSO_SPLIT.search(word) or ("<" in word and self.special.search(word)):
            return None
        if word.isascii() or (max(word) < ALIKE and "\u03a3" not in word and is_normalized("NFC", word) and len(word.lower()) == len(word)):
            return self.split.findall(word.lower())
        return None


def symbols(part: str) -> str:
    """A part as a byte-level vocabulary spells it."""
    return part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(BYTE_SYMBOLS)


class WordIds(WordMemory):
    """The token ids of words, as 32-bit numbers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.reader = WordReader(tokenizer_file)
        self.model = self.reader.tokenizer.model

    def find(self, word: str) -> bytes:
        parts = self.reader.parts(word)
        if parts is None:
            return array("I", self.reader.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if parts == [word]:
            return array("I", [t.id for t in self.model.tokenize(symbols(word))]).tobytes()
        # a part alone is a word that is not split further
        return b"".join(map(self.__getitem__, parts))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The memory of this worker process, kept from task to task."""
    return WordIds(tokenizer_file)
