"""Hard negatives from labelled vectors, through an R-tree packed by sort-tile-recursive order.

For each anchor, its closest rows of the same label are positives.  For each
positive, the closest rows of other labels that score almost as high, but no
higher, are hard negatives.  The score is the integer inner product of vectors
whose components are multiplied by ``SCALE`` and rounded down.

1. Rows are range-partitioned by their first component into tiles, the top level
   of the tree.  Each tile is packed into leaves by its further components in turn.
2. Anchors visit each tile in blocks.  A leaf's bounding box gives, component by
   component, the interval of its inner products with an anchor.  Leaves wait in a queue,
   best upper bound first, and an anchor passes over those whose interval lies outside
   its score window or strictly below its k-th score so far.
3. Each tile's k best rows for each anchor are merged into the k best of all.

Pruning never changes the result, only the work.  Tasks hold one tile and one block of
anchors, both of bounded size, however many rows share a vector or a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.session import materialize

SCALE = 256
#: Rows in a leaf of the tree, most rows in a tile, and most anchors that visit it at once.
LEAF, TILE, BLOCK = 256, 1 << 18, 1 << 16
#: Anchors that are scored together within a task.
CHUNK = 2048
#: Largest size of a scaled component, so that inner products stay exact.
LARGEST = 1 << 26

_FOUND = "anchor_id bigint, slot int, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; shorter vectors end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def pack(points: np.ndarray, leaf: int = LEAF) -> tuple[np.ndarray, np.ndarray]:
    """Row order and first row of each leaf: sort by a component, cut into slabs, and go on in each slab by the next."""
    done, todo = [], [(np.arange(len(points)), 0)]
    while todo:
        rows, axis = todo.pop()
        pages = -(-len(rows) // leaf)
        if pages <= 1 or axis == points.shape[1]:
            done += [rows[i:i + leaf] for i in range(0, len(rows), leaf)]
            continue
        slabs = int(np.ceil(round(pages ** (1 / (points.shape[1] - axis)), 9)))
        rows = rows[np.argsort(points[rows, axis], kind="stable")]
        size = -(-pages // slabs) * leaf
        todo += [(rows[i:i + size], axis + 1) for i in range(0, len(rows), size)]
    return np.concatenate(done), np.cumsum([0, *map(len, done)])


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest number type in which inner products of the rows are exact."""
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    return np.float32 if most < 1 << 24 else np.float64 if most < 1 << 53 else np.int64


def search(points: np.ndarray, ids: np.ndarray, labels: np.ndarray, queries: np.ndarray, own_ids: np.ndarray,
           own_labels: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> np.ndarray:
    """(query, score, id) of each query's k best rows whose score lies within its window.

    Rows have the query's own label or, if ``same_label`` is false, any other; the
    query's own row is left out.  Higher scores come first, ties by smaller id.
    """
    kind = _exact_type(points, queries)
    order, starts = pack(points)
    points, ids, labels, queries = points[order].astype(kind), ids[order], labels[order], queries.astype(kind)
    least, most = np.minimum.reduceat(points, starts[:-1]), np.maximum.reduceat(points, starts[:-1])
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    upper, lower = up @ most.T + down @ least.T, up @ least.T + down @ most.T
    best = np.zeros((0, 3), dtype=np.int64)
    bar = low.copy()  # a row must score this much to count: the window's low end, then the k-th best so far
    for leaf in np.argsort(-upper.max(axis=0), kind="stable"):
        near = np.flatnonzero((upper[:, leaf] >= bar) & (lower[:, leaf] <= high))
        if not len(near):
            continue
        rows = slice(starts[leaf], starts[leaf + 1])
        scores = queries[near] @ points[rows].T
        fits = (scores >= bar[near, None]) & (scores <= high[near, None]) & (ids[rows] != own_ids[near, None])
        q, r = np.nonzero(fits & ((labels[rows] == own_labels[near, None]) == same_label))
        if not len(q):
            continue
        best = np.concatenate([best, np.column_stack([near[q], scores[q, r].astype(np.int64), ids[rows][r]])])
        best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
        first = np.searchsorted(best[:, 0], best[:, 0])
        place = np.arange(len(best)) - first
        best = best[place < k]
        full = best[(place == k - 1)[place < k]]
        bar[full[:, 0]] = np.maximum(bar[full[:, 0]], full[:, 1])
    return best


def _visit(width: int, k: int, window: tuple[int, int] | None):
    """A function that finds, for one tile and one block of anchors, positives or (with a window) negatives."""
    def visit(tile: pa.Table, anchors: pa.Table) -> pa.Table:
        parts = []
        if len(tile) and len(anchors):
            tile, anchors = tile.combine_chunks(), anchors.combine_chunks()
            points = _matrix(tile["vector"].combine_chunks(), width)
            ids, labels = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
            queries = _matrix(anchors["vector"].combine_chunks(), width)
            own = {c: anchors[c].to_numpy() for c in ("anchor_id", "anchor_label", "slot", "positive_id", "positive_score")}
            for a in range(0, len(queries), CHUNK):
                x = {c: v[a:a + CHUNK] for c, v in own.items()}
                score = x["positive_score"]
                if window:
                    low, high = -(-window[0] * score // 100), window[1] * score // 100
                else:
                    low, high = np.full(len(score), np.iinfo(np.int64).min), np.full(len(score), np.iinfo(np.int64).max)
                best = search(points, ids, labels, queries[a:a + CHUNK], x["anchor_id"], x["anchor_label"], low, high, k,
                              same_label=window is None)
                parts.append([x[c][best[:, 0]] for c in ("anchor_id", "slot", "positive_id", "positive_score")]
                             + [best[:, 2], best[:, 1]])
        columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * 6
        names = [x.split()[0] for x in _FOUND.split(", ")]
        return pa.table({n: pa.array(c, pa.int32() if n == "slot" else pa.int64()) for n, c in zip(names, columns)})
    return visit


def _best(tiles: DataFrame, n_tiles: int, anchors: DataFrame, n_anchors: int, width: int, k: int,
          window: tuple[int, int] | None) -> DataFrame:
    """Each anchor's k best rows over all tiles, with ``place`` from 1."""
    blocks = max(1, -(-n_anchors // BLOCK))
    rows = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visits = (anchors.withColumn("block", F.pmod(F.xxhash64("anchor_id", "slot"), F.lit(blocks)).cast("int"))
              .withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))))
    found = rows.groupBy("tile", "block").cogroup(visits.groupBy("tile", "block")).applyInArrow(_visit(width, k, window), _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: str | Column, positives: int = 5, negatives: int = 5,
                        window: tuple[int, int] = (80, 100)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each hard negative.

    ``vectors`` has vec_id, label and embedding; ``anchors`` selects those to mine for.
    A negative scores within ``window``, in hundredths of the positive's score.  Rows
    with a null id, label or vector, or a component that is null or not finite, take no part.
    Scaled components beyond ``LARGEST`` count as that, and shorter vectors as if they ended in zeros.  Rows that share a vec_id are
    separate rows, but none is another's positive or negative; as an anchor such an id
    counts once, with its smallest label and vector.  No rows or no anchors give no result.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
              .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", F.expr(anchors).alias("anchor")
                      if isinstance(anchors, str) else anchors.alias("anchor")))
    total, width = usable.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    n_tiles = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // TILE))
    usable = usable.select("vec_id", "label", "anchor", whole.alias("vector"))
    tiles = materialize(usable.repartitionByRange(n_tiles, F.get("vector", F.lit(0)), "vec_id")
                        .withColumn("tile", F.spark_partition_id()), "tiles")
    n_tiles = (tiles.agg(F.max("tile")).first()[0] or 0) + 1
    rows = tiles.select("tile", "vec_id", "label", "vector")
    chosen = (tiles.where("anchor").groupBy(F.col("vec_id").alias("anchor_id"))
              .agg(F.min(F.struct("label", "vector")).alias("x"))
              .select("anchor_id", F.col("x.label").alias("anchor_label"), F.col("x.vector").alias("vector")))
    chosen = materialize(chosen, "anchors")
    n_anchors, zero = chosen.count(), F.lit(0).cast("long")
    first = chosen.select("*", F.lit(0).alias("slot"), zero.alias("positive_id"), zero.alias("positive_score"))
    close = _best(rows, n_tiles, first, n_anchors, width or 0, positives, None)
    close = materialize(close.select("anchor_id", F.col("place").alias("slot"), F.col("found_id").alias("positive_id"),
                                     F.col("score").alias("positive_score")).where("positive_score >= 0"), "positives")
    found = _best(rows, n_tiles, chosen.join(close, "anchor_id"), n_anchors * positives, width or 0, negatives, window)
    return found.select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
