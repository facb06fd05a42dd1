"""Global ordinals and per-group top-k without a single-task window.

An unpartitioned ``row_number()`` window moves every row into one task.  Here
rows are range-partitioned on the sort key (balanced by sampling, whatever the
key skew, because the sort key is unique), numbered inside each partition in
sort order, and shifted by the sizes of the partitions before them.  The only
data gathered in one place is one size per partition.

Range bounds come from sampling, and two evaluations of the same input can
sample differently, so the partitioned rows are written once (to the
session's checkpoint folder) and both the numbering and the partition sizes
read that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import materialize


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    spark = df.sparkSession
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row under ``order``.

    ``order`` must be a total order (ties broken by a unique column) so the
    numbering is deterministic.  Costs one range shuffle of ``df``.
    """
    n = _partitions(df, num_partitions)
    cols = df.columns
    ranged = materialize(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_seq", F.monotonically_increasing_id()), "ranked")
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (local + F.col("_offset") + 1).cast("int"))
            .select(*cols, name))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    salt_col: str, buckets: int = 64, name: str = "position") -> DataFrame:
    """First ``k`` rows of each group under ``order``, numbered 1..k.

    Two rounds keep a hot group from landing whole in one task: each group is
    split into ``buckets`` by a hash of ``salt_col``, the top k of every bucket
    survive, and the final ranking sees at most ``k * buckets`` rows per group.
    """
    salted = df.withColumn("_bucket", F.pmod(F.hash(F.col(salt_col)), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_bucket").orderBy(*order)
    survivors = (salted.withColumn("_r", F.row_number().over(w1))
                 .where(F.col("_r") <= k).drop("_r", "_bucket"))
    w2 = Window.partitionBy(*group).orderBy(*order)
    return survivors.withColumn(name, F.row_number().over(w2)).where(F.col(name) <= k)
