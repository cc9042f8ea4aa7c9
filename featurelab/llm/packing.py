"""Pack tokenised documents into sequences of fixed length by the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.word_memory import word_ids

PIECES = "doc long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


@dataclass
class Piece:
    doc: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return Piece(self.doc, self.start, self.ids[:at], self.doc_tokens), Piece(self.doc, self.start + at, self.ids[at:], self.doc_tokens)


class SumOfSquaresPacker:
    """Online packing: a piece goes where the sum of squared counts of windows per fill level grows least.

    ``counts[h]`` is the number of open windows with ``h`` tokens. Full windows leave at once. At the end the
    fullest open windows are filled up from the emptiest; the last one is cut into powers of two, which need no padding.
    """

    def __init__(self, size: int, first_id: int = 0):
        self.size, self.next_id = size, first_id
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}
        self.done: list[tuple] = []

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.size:
            full, piece = piece.cut(self.size)
            self._close([full])
        if not len(piece.ids):
            return
        level = self._best_level(len(piece.ids))
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        level += len(piece.ids)
        if level == self.size:
            self._close(window)
            return
        self.open.setdefault(level, []).append(window)
        self.counts[level] += 1

    def _best_level(self, length: int) -> int:
        """The fill level to put ``length`` tokens on; 0 opens a window."""
        n = self.counts
        after = 2 * n[length:] + 1  # what one more window at each level adds
        after[-1] = 0
        before = 1 - 2 * n[: self.size - length + 1]
        before[0] = 0
        change = np.where(n[: self.size - length + 1] > 0, after + before, np.iinfo(np.int64).max)
        change[0] = after[0]
        # of equal levels take the fullest
        return len(change) - 1 - int(change[::-1].argmin())

    def finish(self) -> None:
        left = deque(window for level in sorted(self.open, reverse=True) for window in self.open[level])
        self.open, self.counts[:] = {}, 0
        window: list[Piece] = []
        while left:
            window = left.popleft()
            room = self.size - sum(len(p.ids) for p in window)
            while room and left:
                part, rest = left[-1].pop().cut(room)
                window.append(part)
                room -= len(part.ids)
                if len(rest.ids):
                    left[-1].append(rest)
                elif not left[-1]:
                    left.pop()
            if not room:
                self._close(window)
                window = []
        while window:
            fill = sum(len(p.ids) for p in window)
            size = 1 << (fill.bit_length() - 1)
            now = []
            while size:
                part, rest = window.pop(0).cut(size)
                now.append(part)
                size -= len(part.ids)
                if len(rest.ids):
                    window.insert(0, rest)
            self._close(now)

    def _close(self, window: list[Piece]) -> None:
        offset = 0
        for p in window:
            self.done.append((p.doc, p.start, len(p.ids), zlib.crc32(p.ids.astype("<u4").tobytes()), p.doc_tokens, self.next_id, offset))
            offset += len(p.ids)
        self.next_id += 1

    def take(self) -> pd.DataFrame:
        rows, self.done = self.done, []
        return pd.DataFrame(rows, columns=["doc", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]).astype({"doc": "Int64"})


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenise whole texts, close each with ``end_id``, and pack them into sequences of at most ``size`` tokens.

    Returns one row per piece of a document: ``key``, ``start``, ``length``, ``ids_crc32`` (of its 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset``. Each partition fills sequences of its own, so no row is shuffled. A null text
    is empty and has only ``end_id``. Repeated rows are packed each time. ``tokenizer_file`` must be readable on all executors.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, end = word_ids(tokenizer_file), np.array([end_id], np.uint32).tobytes()
        packer = SumOfSquaresPacker(size, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, text in zip(batch["doc"], batch["text"]):
                ids = np.frombuffer(known.of_text(text or "") + end, np.uint32)
                packer.add(Piece(None if pd.isna(doc) else int(doc), 0, ids, len(ids)))
            yield packer.take()
        packer.finish()
        yield packer.take()

    # keys travel as text: a null among them would turn numbers into floats
    rows = docs.select(F.col(key).cast("long").cast("string").alias("doc"), F.col(text).cast("string").alias("text"))
    return rows.mapInPandas(pack, PIECES).withColumnRenamed("doc", key)
