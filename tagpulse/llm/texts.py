"""Shared steps: mapping texts in Arrow batches, labelled samples, and joins with small tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Words as runs of anything but ASCII white space, as a Java pattern.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that are measured at once; Spark bounds its batches by rows only.
BATCH_BYTES = 4 << 20


def _by_size(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices whose texts take about ``BATCH_BYTES``; a longer text is a slice of its own."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = (np.cumsum(sizes) - sizes) // BATCH_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]
    for a, b in zip(starts[:-1], starts[1:]):
        yield batch.slice(a, b - a)


def map_texts(rows: DataFrame, measure: Callable[[pa.Array], dict[str, pa.Array]], columns: str) -> DataFrame:
    """Replace column ``text`` by ``columns`` (DDL), which ``measure`` computes for a batch of texts.

    A null text is passed on as null.  All other columns stay.
    """
    keep = [c for c in rows.columns if c != "text"]
    added = StructType.fromDDL(columns)
    schema = StructType([rows.schema[c] for c in keep] + added.fields)
    names = [f.name for f in added]

    def run(batches):
        for whole in batches:
            for batch in _by_size(whole):
                found = measure(batch.column("text"))
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [found[n] for n in names],
                                                 names=keep + names)
        # Spark keeps the process for later tasks; it shouldn't keep this one's memory too.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def remainder(doc_id: str | Column, modulus: int) -> Column:
    """crc32 of the id as text, modulo ``modulus``: a stable split into folds; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % modulus


def is_fold(doc_id: str, modulus: int, fold: int) -> Column:
    return F.coalesce(remainder(doc_id, modulus) == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents outside fold 0 of 5.

    The documents with the smallest hashes of their ids are taken, so the
    sample is the same in each run.  Labels other than 0 and 1 are left out; a
    document with both counts as 1.
    """
    chosen = (labels.where(F.col(label).isin(0, 1) & (remainder("doc_id", 5) != 0))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def join_lookup(rows: DataFrame, lookup: DataFrame, on: list[str], how: str = "left",
                broadcast_rows: int = 500_000) -> DataFrame:
    """Join with a written table: broadcast if it holds few rows, else by a shuffle that splits hot keys."""
    small = lookup.limit(broadcast_rows + 1).count() <= broadcast_rows
    return rows.join(F.broadcast(lookup) if small else lookup, on, how)
