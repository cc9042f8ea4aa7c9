"""Token counts of whole texts and of each of their prefixes.

The last token of a text's encoding and the encoding of what stands before it follow from each other, so one walk over a
word gives the number of tokens after each of its letters. A text stores these numbers as one signed byte for each character: what that
character adds. Sums over them say how many tokens any prefix has and which prefix fits a budget, without encoding again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.word_memory import WHITE, WordMemory, WordReader, symbols

NEVER = 1 << 60
START = 1 << 48  # stands for the token before a word
WORD_END = "</w>"
COUNTS = "n_bytes long, n_tokens long, steps binary"

_white = np.zeros(0x3002, bool)
_white[[ord(c) for c in map(chr, range(0x3001)) if re.match(f"[{WHITE}]", c)]] = True

NEVER = 1 << 60
START = 1 << 48  # stands for the token before a word
WORD_END = "</w>"
ALIKE = "\u0530"  # below it Python and the tokenizer agree on letters and on lower case, but for the capital sigma
# byte-level vocabularies show a byte that is no printable character as one from U+0100 on
_hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
BYTE_SYMBOLS = {b: 256 + n for n, b in enumerate(_hidden)}
COUNTS = "n_bytes long, n_tokens long, steps binary"

_white = np.zeros(0x3002, bool)
_white[[ord(c) for c in map(chr, range(0x3001)) if re.match(f"[{WHITE}]", c)]] = True


class MergeTable:
    """The merges of a byte-pair vocabulary whose words end in ``</w>``, and which tokens may stand side by side."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]]):
        size = max(vocab.values()) + 1
        self.rank: dict[int, int] = {}
        self.formed, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        for rank, (a, b) in enumerate(merges):
            whole = vocab[a + b]
            self.rank[vocab[a] << 24 | vocab[b]] = rank
            if self.formed[whole] < 0:
                self.formed[whole], self.left[whole], self.right[whole] = rank, vocab[a], vocab[b]
        whole_ones: dict[str, list[int]] = {}
        stable = [True] * size
        for text, token in sorted(vocab.items(), key=lambda v: self.formed[v[1]]):
            a, b = self.left[token], self.right[token]
            # other merges may tear a token's own text apart: such a token never occurs
            stable[token] = a < 0 or (stable[a] and stable[b] and not self.merge(a, b, within=True))
            if stable[token]:
                ends = text.endswith(WORD_END)
                whole_ones.setdefault(text.removesuffix(WORD_END), [-1, -1])[ends] = token
        self.tokens = ahocorasick.Automaton()
        for text, (inner, last) in whole_ones.items():
            self.tokens.add_word(text, (len(text), inner, last))
        self.tokens.make_automaton()
        self.apart = _Apart(self)

    def merge(self, a: int, b: int, within: bool = False) -> bool:
        """Whether any merge joins the end of ``a`` to the start of ``b``; ``within`` leaves out that of the two themselves.

        Goes back in time from the whole tokens to the letters at their border: two parts join if their merge
        comes before the merges that make each of them part of something longer. Of equal merges the left one is first.
        """
        until_a = until_b = NEVER
        rank, formed = self.rank, self.formed
        while True:
            found = rank.get(a << 24 | b, NEVER)
            if found < until_a and found <= until_b and not within:
                return True
            within = False
            if formed[a] > formed[b]:
                until_a, a = formed[a], self.right[a]
            elif formed[b] >= 0:
                until_b, b = formed[b], self.left[b]
            else:
                return False

    def steps(self, word: str) -> list[int]:
        """What each symbol adds to the number of tokens, if the word ends with it.

        At each place one token fits what stands before it if the word goes on there, and one if it ends there.
        """
        apart = self.apart
        if len(apart) > 500_000:
            apart.clear()
        # last[n] is the last token of the first n symbols, moved up to make a pair with the next one
        inner, last, steps = [0], [START], []
        here, goes_on, total = -1, False, 0
        for end, (size, inside, ending) in self.tokens.iter(word):
            if end != here:
                here, goes_on, ends = end, False, False
            elif goes_on and ends:
                continue
            at = end + 1 - size
            before = last[at]
            if inside >= 0 and not goes_on and apart[before | inside]:
                goes_on = True
                last.append(inside << 24)
                inner.append(inner[at] + 1)
            if ending >= 0 and not ends and apart[before | ending]:
                ends = True
                now = inner[at] + 1
                steps.append(now - total)
                total = now
        return steps


class _Apart(dict):
    """For pairs of tokens: whether they may stand side by side."""

    def __init__(self, table: MergeTable):
        super().__init__()
        self.table = table

    def __missing__(self, pair: int) -> bool:
        before, token = pair >> 24, pair & 0xFFFFFF
        self[pair] = fits = pair >= START or not self.table.merge(before, token)
        return fits


class PrefixCounter(WordMemory):
    """What each character of a word adds to the number of tokens."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        self.reader = WordReader(tokenizer_file)
        model = self.reader.spec["model"]
        if model.get("end_of_word_suffix") != WORD_END:
            raise ValueError(f"{tokenizer_file} does not mark word ends with {WORD_END}")
        self.merges = MergeTable(model["vocab"], model["merges"])

    def find(self, word: str) -> bytes:
        out, start = b"", 0
        for found in self.reader.special.finditer(word) if "<" in word else ():
            # until its last character a special string is text like any other
            steps = np.frombuffer(self._plain(word[start : found.end() - 1]), np.int8)
            out += steps.tobytes() + _bytes([1 - int(steps[found.start() - start :].sum())])
            start = found.end()
        return out + self._plain(word[start:])

    def _plain(self, word: str) -> bytes:
        """The steps of a word without special strings."""
        parts = self.reader.parts(word)
        if parts == [word]:
            return self._part(word)
        if parts is not None:
            # a part alone is a word that is not split further
            return b"".join(map(self.__getitem__, parts))
        # a letter and its marks may become one character, and one character two
        whole = regex.findall(r"\X", word)
        read = [self.reader.tokenizer.normalizer.normalize_str(c) for c in whole]
        shown = "".join(read)
        steps = np.frombuffer(b"".join(self._part(shown[a:b]) for _, (a, b) in self.reader.tokenizer.pre_tokenizer.pre_tokenize_str(shown)), np.int8)
        ends = accumulate(map(len, read))
        return b"".join(_bytes([int(steps[a:b].sum())] + [0] * (len(c) - 1)) for c, (a, b) in zip(whole, pairwise([0, *ends])))

    def _part(self, part: str) -> bytes:
        """The steps of what the tokenizer never splits further."""
        if part[0] == "'" and len(part) > 2 and part[1:].isalpha():
            # an ending such as 've is one part only when it is whole
            totals = [sum(sum(self.merges.steps(p)) for p in self.reader.split.findall(part[:n])) for n in range(len(part))]
            return _bytes([b - a for a, b in pairwise([*totals, sum(self.merges.steps(part))])])
        steps = self.merges.steps(symbols(part))
        if part.isascii():
            return _bytes(steps)
        ends = accumulate(len(c.encode()) for c in part)
        return _bytes([sum(steps[a:b]) for a, b in pairwise([0, *ends])])

    def steps(self, text: str) -> np.ndarray:
        """What each character of a text adds to its number of tokens."""
        out = np.zeros(len(text), np.int8)
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        out[~_white[np.minimum(codes, 0x3001)]] = np.frombuffer(self.of_text(text), np.int8)
        return out


def _bytes(steps: list[int]) -> bytes:
    return array("b", steps).tobytes()


@lru_cache(maxsize=1)
def prefix_counter(tokenizer_file: str) -> PrefixCounter:
    """The counter of this worker process; it keeps the words it knows from task to task."""
    return PrefixCounter(tokenizer_file)


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add the struct ``into`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``steps`` of the whole text.

    ``steps`` holds one signed byte for each character. ``tokens_of_prefix`` and ``prefix_of_tokens`` read it. The counts are those of
    the tokenizer without added tokens. Inside a letter with combining marks, the count is that after its last mark.
    A null text counts as empty; other columns pass unchanged. ``tokenizer_file`` must be readable on all executors.
    """

    @F.pandas_udf(COUNTS)
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = prefix_counter(tokenizer_file)
        for texts in batches:
            rows = []
            for t in texts:
                steps = counter.steps(t or "")
                rows.append((len((t or "").encode()), int(steps.sum(dtype=np.int64)), steps.tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_tokens", "steps"])

    return docs.withColumn(into, count(docs[text].cast("string")))


def tokens_of_prefix(steps: Column, characters: Column) -> Column:
    """How many tokens the first ``characters`` characters of a text have; null if either is null."""

    @F.pandas_udf("long")
    def total(held: pd.Series, upto: pd.Series) -> pd.Series:
        return pd.Series([None if s is None or pd.isna(n) else int(np.frombuffer(s, np.int8)[: max(int(n), 0)].sum(dtype=np.int64)) for s, n in zip(held, upto)], dtype="Int64")

    return total(steps, characters)


def prefix_of_tokens(steps: Column, budget: Column) -> Column:
    """The most characters from the start of a text that have at most ``budget`` tokens; null if either is null."""

    @F.pandas_udf("long")
    def longest(held: pd.Series, most: pd.Series) -> pd.Series:
        out = []
        for s, n in zip(held, most):
            if s is None or pd.isna(n):
                out.append(None)
                continue
            fits = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= n)
            out.append(int(fits[-1]) + 1 if len(fits) else 0)
        return pd.Series(out, dtype="Int64")

    return longest(steps, budget)
