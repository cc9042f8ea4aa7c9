"""Chat transcripts as marked-up text: typed content parts, reversible escapes, and a loss mask.

A turn reads ``<|im_start|>role\\ntext<|im_end|>\\n``. In texts and roles a
backslash goes into whatever looks like a control string (``<|`` becomes
``<\\|``, ``<\\|`` becomes ``<\\\\|``), so only the template can write one.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|line|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)
TURN_SCHEMA = "conv string, role string, formatted string, begins long, loss array<struct<start:long,end:long>>, attachments array<struct<kind:string,ref:string,at:long,tokens:long>>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartVisitor:
    """Flattens the content parts of one turn into text with placeholders.

    ``attachments`` gets one ``(kind, ref, place of the placeholder, tokens it expands to)`` each.
    Unknown kinds count as documents of one page; missing sizes count as one unit.
    """

    def __init__(self, patch: int = 28, audio_rate: float = 25.0, page_tokens: int = 1024):
        self.patch, self.audio_rate, self.page_tokens = patch, audio_rate, page_tokens
        self.out: list[str] = []
        self.plain: list[str] = []
        self.length = 0
        self.attachments: list[tuple[str, str | None, int, int]] = []

    def flatten(self, parts) -> str:
        for part in parts if parts is not None else []:
            if part is not None:
                getattr(self, f"visit_{part.get('type') or 'text'}", self.visit_document)(part)
        self._close_text()
        return "".join(self.out)

    def visit_text(self, part: dict) -> None:
        self.plain.append(part.get("text") or "")

    def visit_image(self, part: dict) -> None:
        across, down = (max(1, math.ceil((part.get(side) or 1) / self.patch)) for side in ("width", "height"))
        self._attach("image", part, across * down)

    def visit_audio(self, part: dict) -> None:
        self._attach("audio", part, max(1, math.ceil((part.get("seconds") or 0) * self.audio_rate)))

    def visit_document(self, part: dict) -> None:
        self._attach("document", part, int(part.get("pages") or 1) * self.page_tokens)

    def _attach(self, kind: str, part: dict, tokens: int) -> None:
        self._close_text()
        self.attachments.append((kind, part.get("ref"), self.length, tokens))
        self._add(f"<|{kind}|>")

    def _close_text(self) -> None:
        # neighbouring texts are escaped together: a control string may span them
        self._add(escape("".join(self.plain)))
        self.plain = []

    def _add(self, text: str) -> None:
        self.out.append(text)
        self.length += len(text)


def format_conversations(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts") -> DataFrame:
    """One row per turn, each conversation in order within one partition.

    ``parts`` is an array of structs with ``type`` (text, image, audio, document) and any of ``text``, ``ref``,
    ``width``, ``height``, ``seconds`` and ``pages``. Returns ``conv`` (the key as text), ``role``, ``formatted``,
    ``begins`` (where the turn starts in its conversation), ``loss`` (spans of assistant text in the conversation)
    and ``attachments``. Null roles and parts are empty; a null key is a conversation of its own; repeated
    turns are all kept. Rows stream through, so a conversation may be longer than memory.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, begins = "", 0
        for batch in batches:
            rows = []
            for own, speaker, content in zip(batch["conv"], batch["role"], batch["parts"]):
                if own != conv:
                    conv, begins = own, 0
                visitor = PartVisitor()
                text = visitor.flatten(content)
                head = f"{START}{escape(speaker or '').replace(chr(10), LINE)}\n"
                at = begins + len(head)
                loss = [{"start": at, "end": at + len(text)}] if speaker == "assistant" and text else []
                found = [{"kind": k, "ref": r, "at": at + p, "tokens": n} for k, r, p, n in visitor.attachments]
                whole = f"{head}{text}{END}\n"
                rows.append((own, speaker, whole, begins, loss, found))
                begins += len(whole)
            yield pd.DataFrame(rows, columns=["conv", "role", "formatted", "begins", "loss", "attachments"])

    rows = messages.select(F.col(key).cast("string").alias("conv"), F.col(turn).alias("turn"), F.col(role).cast("string").alias("role"), F.col(parts).alias("parts"))
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "parts")
    return ordered.select("conv", "role", "parts").mapInPandas(write, TURN_SCHEMA)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted turns back: per conversation its length and hashes of all turns and of the text under the loss mask.

    Takes the rows of ``format_conversations`` as they come, without a shuffle in between.
    """
    columns = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, state = "", None
        for batch in batches:
            done = []
            for own, whole, begins, loss in zip(batch["conv"], batch["formatted"], batch["begins"], batch["loss"]):
                if state is None or own != conv:
                    if state:
                        done.append(_closed(conv, state))
                    conv, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                speaker, text = TURN.fullmatch(whole).groups()
                state[0] += 1
                state[1].update(f"{unescape(speaker.replace(LINE, chr(10)))}\n{unescape(text)}\n".encode())
                for span in loss:
                    learned = unescape(whole[span["start"] - begins : span["end"] - begins])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(whole)
            yield pd.DataFrame(done, columns=columns)
        if state:
            yield pd.DataFrame([_closed(conv, state)], columns=columns)

    return formatted.select("conv", "formatted", "begins", "loss").mapInPandas(
        read, "conv string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _closed(conv: str | None, state: list) -> tuple:
    turns, said, chars, learned, length = state
    return conv, turns, said.hexdigest(), chars, learned.hexdigest(), length
