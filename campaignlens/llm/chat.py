"""Format conversations for training, with a loss mask on assistant texts.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  The three markers
are special tokens of the tokenizer, and inside roles and texts every ``<|``
gets a backslash, ``<\\|``, so no text can imitate a marker; reading the format
removes it again.  A rendered conversation is encoded once, with the place of
every token in the text, and binary search finds the tokens of each assistant
text.  Since tokens never cross a marker, a long conversation can be rendered
in parts of whole turns without changing a token.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm.texts import stored

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
TURNS_PER_PART = 1_000
PART_CHARS = 1 << 20
TURN_PATTERN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)
FORMATTED = ("conversation bigint, part bigint, piece bigint, formatted string, token_ids array<int>, "
             "starts array<int>, ends array<int>, loss_mask array<boolean>")


def escape(text: str) -> str:
    """Put one more backslash between ``<`` and ``|``, however many there are."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted text of turns, and the spans of its assistant texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def loss_mask(spans: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True for the tokens inside any of the spans; both are in ascending order."""
    first = np.searchsorted(starts, spans[:, 0], "left")
    last = np.maximum(first, np.searchsorted(ends, spans[:, 1], "right"))
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    return np.cumsum(change)[:-1] > 0


@lru_cache(maxsize=2)
def chat_tokenizer(definition: str):
    """The tokenizer with the markers as special tokens after its vocabulary."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens(list(MARKERS))
    return tokenizer


def format_conversations(turns: DataFrame, definition: str, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Render, encode and mask conversations given as one row per turn.

    ``definition`` is the JSON text of a byte-level tokenizer.  Turns are
    ordered by number, rows with the same number by role and text; a missing
    number comes first.  Null roles and texts are empty, and repeated rows
    repeat.  Returns rows of whole turns, ordered by ``conversation``,
    ``part`` and ``piece``: the formatted text, its token ids, where each
    token starts and ends, and the loss mask.
    """
    shared = turns.sparkSession.sparkContext.broadcast(definition)

    def finish(head: tuple, piece: int, rows: list[tuple[str, str]]) -> pa.RecordBatch:
        formatted, spans = render(rows)
        coded = chat_tokenizer(shared.value).encode(formatted, add_special_tokens=False)
        starts, ends = np.array(coded.offsets, np.int32).reshape(-1, 2).T
        values = [*head, piece, formatted, coded.ids, starts, ends, loss_mask(spans, starts, ends)]
        kinds = [pa.int64()] * 3 + [pa.string()] + [pa.list_(pa.int32())] * 3 + [pa.list_(pa.bool_())]
        return pa.record_batch([pa.array([v], k) for v, k in zip(values, kinds)],
                               names=[c.split()[0] for c in FORMATTED.split(", ")])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, piece, rows, size = None, 0, [], 0
        for batch in batches:
            for conv, part, who, said in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and ((conv, part) != head or size >= PART_CHARS):
                    yield finish(head, piece, rows)
                    piece, rows, size = piece + 1, [], 0
                if (conv, part) != head:
                    head, piece = (conv, part), 0
                rows.append((who, said))
                size += len(said)
        if rows:
            yield finish(head, piece, rows)

    number = F.col(turn).cast("bigint")
    source = turns.select(
        F.col(conversation).cast("bigint").alias("conversation"),
        F.coalesce(F.floor(number / TURNS_PER_PART), F.lit(-(1 << 62))).cast("bigint").alias("part"),
        number.alias("number"), F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    return (source.repartition("conversation", "part")
            .sortWithinPartitions("conversation", "part", "number", "role", "text")
            .select("conversation", "part", "role", "text").mapInArrow(write, FORMATTED))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted text."""
    return [(unescape(r), unescape(t)) for r, t in TURN_PATTERN.findall(formatted)]


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """What the masked tokens cover, each character once.

    Runs of masked tokens never touch, as every text ends with a marker.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[False], mask, [False]]).astype(np.int8)))
    return "".join(unescape(formatted[starts[a]:ends[b - 1]]) for a, b in edges.reshape(-1, 2))


def conversation_digests(turns: DataFrame, definition: str, conversation: str = "conv_id",
                         **columns: str) -> DataFrame:
    """Format conversations and digest what the formatted texts hold, one row each.

    Takes what :func:`format_conversations` takes.  Most conversations are
    formatted and digested in one task.  Only those whose parts went to several
    tasks are brought together, since a digest has to run over them in order.
    """
    rows = stored(_digests(format_conversations(turns, definition, conversation, **columns)), "digests")
    split = stored(rows.groupBy(F.col("conversation").alias("split")).count().where("count > 1").select("split"),
                   "split-conversations")
    again = turns.join(split, turns[conversation].cast("bigint").eqNullSafe(split["split"]), "left_semi")
    joined = (format_conversations(again, definition, conversation, **columns).drop("token_ids")
              .repartition("conversation").sortWithinPartitions("conversation", "part", "piece"))
    return (rows.join(split, F.col("conversation").eqNullSafe(F.col("split")), "left_anti")
            .unionByName(_digests(joined)))


def _digests(formatted: DataFrame) -> DataFrame:
    """Digests over neighbouring rows of one conversation, one row in memory at a time."""
    def finished(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*[(c, n, t.hexdigest(), m, x.hexdigest(), f) for c, n, t, m, x, f in done])) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                               names=["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                      "formatted_chars"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, now = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if now is None or row["conversation"] != now[0]:
                    now = [row["conversation"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    done.append(now)
                for role, text in read_turns(row["formatted"]):
                    now[1] += 1
                    now[2].update(f"{role}\n{text}\n".encode())
                loss = masked_text(row["formatted"], row["starts"], row["ends"], np.array(row["loss_mask"], bool))
                now[3] += len(loss)
                now[4].update(loss.encode())
                now[5] += len(row["formatted"])
            yield finished(done[:-1])
            done = done[-1:]
        yield finished(done)

    return (formatted.select("conversation", "formatted", "starts", "ends", "loss_mask")
            .mapInArrow(digest, "conversation bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                "loss_sha256 string, formatted_chars bigint"))
