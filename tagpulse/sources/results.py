"""Result tables on plain Parquet with idempotent, all-or-nothing writes.

There is no MERGE on plain Parquet, so each version or micro-batch has its own
directory, and each attempt to write one gets a new directory.  Spark's commit
protocol writes ``_SUCCESS`` last, and readers take the newest attempt that has
it.  A failed write is therefore never visible, and a failed rewrite leaves the
complete earlier result in place.

* `VersionedTable`: each version replaces the whole table (batch merges).
* `BatchTable`: each micro-batch writes only its own rows; readers fold the
  batches by key, either adding counts or letting the latest batch win.
  `compact` folds everything up to a batch into a base so reads stay short.
* `Snapshot`: one small row per batch; readers take the newest.

Superseded directories are removed one step late, so readers that began before
a switch can finish, and only if this process wrote them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _children(spark: SparkSession, root: str, prefix: str) -> list[tuple[int, int, str]]:
    """(id, attempt, path) of every ``{prefix}={id}.{attempt}`` directory under root."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            n, _, attempt = name[len(prefix) + 1:].partition(".")
            found.append((int(n), int(attempt or 0), f"{root}/{name}"))
    return sorted(found)


def committed(spark: SparkSession, root: str, prefix: str, after: int | None = None) -> dict[int, str]:
    """Path of the newest complete attempt for each id, by ascending id.

    With ``after``, only ids above it are looked at.
    """
    fs, _ = _fs(spark, root)
    done = {}
    for n, _, path in _children(spark, root, prefix):
        if (after is None or n > after) and fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")):
            done[n] = path
    return done


# Directories that this process wrote, and may therefore remove.
_WRITTEN: set[str] = set()


def _write(df: DataFrame, root: str, prefix: str, n: int, partition_by: Sequence[str] = ()) -> None:
    """Write the next attempt for an id; older attempts stay until `_tidy`."""
    attempts = [a for i, a, _ in _children(df.sparkSession, root, prefix) if i == n]
    path = f"{root}/{prefix}={n}.{max(attempts, default=0) + 1}"
    df.write.partitionBy(*partition_by).parquet(path)
    _WRITTEN.add(path)
    for attempt in attempts[:-1]:
        _remove(df.sparkSession, f"{root}/{prefix}={n}.{attempt}")


def _remove(spark: SparkSession, path: str) -> None:
    """Remove a directory if this process wrote it."""
    if path in _WRITTEN:
        fs, p = _fs(spark, path)
        fs.delete(p, True)
        _WRITTEN.discard(path)


def _tidy(spark: SparkSession, root: str, prefix: str, before: int) -> None:
    """Remove this process's directories with ids below ``before``."""
    for n, _, path in _children(spark, root, prefix):
        if n < before:
            _remove(spark, path)


class VersionedTable:
    """A table replaced whole by each version; readers see the newest complete one."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def versions(self, spark: SparkSession) -> list[int]:
        return list(committed(spark, self.root, "v"))

    def write(self, df: DataFrame, version: int, partition_by: Sequence[str] = ()) -> None:
        _write(df, self.root, "v", version, partition_by)

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        have = committed(spark, self.root, "v")
        if version is None:
            version = max(have, default=None)
        return spark.read.parquet(have[version]) if version in have else None

    def latest_before(self, spark: SparkSession, version: int) -> int | None:
        return max((v for v in self.versions(spark) if v < version), default=None)


class BatchTable:
    """A keyed table fed one micro-batch at a time.

    ``mode="add"``: each batch holds deltas; a key's value is the sum of its
    counts and the latest of its times.  ``mode="set"``: each batch holds new
    values; the row from the highest batch wins.
    """

    def __init__(self, root: str, keys: Sequence[str], mode: str, count_cols: Sequence[str] = ("count",),
                 time_cols: Sequence[str] = ()):
        if mode not in ("add", "set"):
            raise ValueError(mode)
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.mode = mode
        self.count_cols = list(count_cols)
        self.time_cols = list(time_cols)

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write(df.withColumn("_batch", F.lit(batch_id).cast("long")), self.root, "batch", batch_id)

    def _fold(self, parts: DataFrame) -> DataFrame:
        if self.mode == "add":
            aggs = ([F.sum(c).cast("long").alias(c) for c in self.count_cols]
                    + [F.max(c).alias(c) for c in self.time_cols] + [F.max("_batch").alias("_batch")])
            return parts.groupBy(*self.keys).agg(*aggs)
        values = [c for c in parts.columns if c not in self.keys and c != "_batch"]
        newest = F.max_by(F.struct(*values), F.col("_batch"))
        return (parts.groupBy(*self.keys).agg(newest.alias("_v"), F.max("_batch").alias("_batch"))
                .select(*self.keys, "_v.*", "_batch"))

    def _parts(self, spark: SparkSession, upto: int | None, base_below: int | None = None) -> DataFrame | None:
        """Rows of the newest base and of the batches after it."""
        bases = {n: p for n, p in committed(spark, self.root, "base").items()
                 if (upto is None or n <= upto) and (base_below is None or n < base_below)}
        base = max(bases, default=None)
        batches = [p for n, p in committed(spark, self.root, "batch", after=base).items() if upto is None or n <= upto]
        paths = ([bases[base]] if base is not None else []) + batches
        return spark.read.parquet(*paths) if paths else None

    def read(self, spark: SparkSession, upto: int | None = None) -> DataFrame | None:
        """The folded table after batch ``upto`` (default: every committed batch)."""
        parts = self._parts(spark, upto)
        return None if parts is None else self._fold(parts).drop("_batch")

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the fold of everything up to ``batch_id`` as a new base.

        Reads only older bases, so a retry after a failure rebuilds the same
        base.  What the base before it had already folded is then removed.
        """
        parts = self._parts(spark, batch_id, base_below=batch_id)
        if parts is None:
            return
        _write(self._fold(parts), self.root, "base", batch_id)
        last = max((n for n in committed(spark, self.root, "base") if n < batch_id), default=None)
        if last is not None:
            _tidy(spark, self.root, "batch", last + 1)
            _tidy(spark, self.root, "base", last)

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that no reader needs any more: what the newest base but one has folded, and older attempts.

        Each process removes such folders of its own; those of a process that was stopped
        stay, at most one compaction interval of them, until someone deletes the listed ones.
        """
        bases = sorted(committed(spark, self.root, "base"))
        old = bases[-2] if len(bases) > 1 else -1
        current = {*committed(spark, self.root, "base").values(), *committed(spark, self.root, "batch").values()}
        return [path for prefix, least in (("base", old), ("batch", old + 1))
                for n, _, path in _children(spark, self.root, prefix) if n < least or path not in current]

    def expire(self, spark: SparkSession, stale: Column) -> None:
        """Remove the rows for which ``stale`` holds from the stored table."""
        newest = max([*committed(spark, self.root, "base"), *committed(spark, self.root, "batch")], default=None)
        if newest is not None:
            _write(self._fold(self._parts(spark, newest)).where(~F.coalesce(stale, F.lit(False))), self.root, "base", newest)


class Snapshot:
    """A one-row summary written per batch; readers take the newest complete one."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        _write(df.withColumn("updated_at", F.current_timestamp()).coalesce(1), self.root, "batch", batch_id)
        _tidy(df.sparkSession, self.root, "batch", batch_id - 1)

    def newest(self, spark: SparkSession) -> int:
        """Number of the newest complete batch, or -1."""
        return max(committed(spark, self.root, "batch"), default=-1)

    def read(self, spark: SparkSession) -> DataFrame | None:
        have = committed(spark, self.root, "batch")
        return spark.read.parquet(have[max(have)]) if have else None
