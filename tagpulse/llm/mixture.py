"""Mixing sources to target weights.

Documents get hash-random keys and are range-sorted within their source; a
distributed prefix sum of their sizes tells where each source's word budget
ends.  Range partitions split a source that holds most rows, and only narrow
rows move.

Null texts have size 0; a null source is a source of its own and sorts last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.texts import WORD, join_lookup
from tagpulse.operators.ranking import global_row_number
from tagpulse.session import materialize

WEIGHTS = (5, 2, 1)
#: Words of the whole mix, as a share of the words of all sources.
SHARE = 1.5
#: Most times that a document is repeated.
MAX_EPOCHS = 2


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """(no_source, source, source_size, target) from each source's size.

    Sources in code-point order take ``weights`` in turn.  A target above
    ``max_epochs`` times its source's size stops there, and the excess is
    shared anew among the others.  Each round sums whole numbers and changes
    one rate, so reruns agree to the last bit.
    """
    ranked = global_row_number(sizes, [F.col("no_source"), F.col("source")], "place")
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    ranked = materialize(ranked.select("no_source", "source", "source_size", weight.cast("long").alias("weight"),
                                       (F.col("source_size") * max_epochs).alias("most")), "sources")
    total = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    rate, full = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(rate) >= F.col("most")
        n, held, free = ranked.agg(F.count_if(above), F.sum(F.when(above, F.col("most"))),
                                   F.sum(F.when(~above, F.col("weight")))).first()
        if n == full or not free:
            break
        rate, full = (total - (held or 0)) / free, n
    return ranked.select("no_source", "source", "source_size",
                         F.least(F.col("weight") * F.lit(rate), F.col("most").cast("double")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE,
                max_epochs: int = MAX_EPOCHS, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken) for each document.

    ``taken`` counts the words that the mix takes from the document, repeats
    included: whole epochs, then whole documents in random order, then the
    beginning of the one at which the budget ends.
    """
    rows = docs.select("doc_id", "source", F.col("source").isNull().alias("no_source"),
                       F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))
    rows = rows.withColumn("key", F.xxhash64("doc_id", F.lit(seed)))
    order = ["no_source", "source", "key", "doc_id", "size"]
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = materialize(rows.repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "mixture")
    group = ["no_source", "source", "part"]
    sums = materialize(rows.withColumn("source", F.coalesce("source", F.lit("")))
                       .groupBy(group).agg(F.sum("size").alias("part_size")), "part-sizes")
    targets = source_targets(rows.groupBy("no_source", "source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_epochs).withColumn("source", F.coalesce("source", F.lit("")))
    earlier = Window.partitionBy("no_source", "source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(sums.withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
                         .join(targets, ["no_source", "source"]).drop("part_size"), "offsets")
    inside = (Window.partitionBy(*group).orderBy("key", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = join_lookup(rows.withColumn("source", F.coalesce("source", F.lit("")))
                       .withColumn("upto", F.sum("size").over(inside)), before, group)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - epochs * F.col("source_size") - (F.col("before") + F.col("upto") - F.col("size"))
    return rows.select("doc_id", F.when(~F.col("no_source"), F.col("source")).alias("source"), "size", "source_size",
                       "target", (epochs * F.col("size") + F.least(F.greatest(rest, F.lit(0)), F.col("size")))
                       .cast("long").alias("taken"))
