"""Helpers shared by the operators that read whole texts in Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from campaignlens.config import fresh_output_dir

SLICE_BYTES = 4 << 20
TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the cluster's shared folder and read back.

    This cuts the lineage, and since a written table has a known size, Spark
    sends it to all tasks in a later join only if it is small.
    """
    target = fresh_output_dir(rows.sparkSession, name)
    rows.write.parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer definition as text, from ``path`` or the folder TOKENIZER_DIR.

    It is read once by the driver and travels with the tasks, so executors
    need no copy of the file.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as f:
        return f.read()


def slices(batches: Iterator[pa.RecordBatch], text: int = 1,
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text column of each piece holds about ``max_bytes``.

    A single longer text forms a piece of its own; no text is cut.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        group = (np.cumsum(size, dtype=np.int64) - size) // max_bytes
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text: ``(offsets, codes, distinct words)``.

    A word is a run of characters other than space, tab, newline, vertical
    tab, form feed and carriage return.  Text ``i`` has the words
    ``distinct[codes[offsets[i]:offsets[i + 1]]]``; a null text has none.
    """
    filled = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(filled)
    flat = lists.flatten()
    keep = pc.greater(pc.binary_length(flat), 0)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    if not pc.all(keep, min_count=0).as_py():
        kept = np.concatenate([[0], np.cumsum(keep.to_numpy(zero_copy_only=False))])
        offsets = kept[offsets]
        flat = flat.filter(keep)
    coded = flat.dictionary_encode()
    return offsets, coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def join_words(offsets: np.ndarray, codes: np.ndarray, encoded: pa.Array,
               separator: bytes = b"") -> pa.Array:
    """For each text, the encoded forms of its words put together."""
    taken = encoded.take(pa.array(codes))
    lists = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), taken)
    return pc.binary_join(lists, pa.scalar(separator, encoded.type))
