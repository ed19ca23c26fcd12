"""Hard negatives for training embeddings: rows of another label that score almost like a positive.

The search follows the pruning of large inner products.  Rows lie in buckets of one
label, or a few small ones, and of similar length; a bucket keeps its coordinates as
sorted lists.  An inner product of at least a threshold bounds the angle between two
vectors, and this bounds each coordinate of the other vector.  For every anchor the
lists of its few largest coordinates are cut to these ranges and intersected, and only
what is left is scored.  Where the ranges leave most of a bucket, as with thresholds far
below the vectors' lengths, all of it is scored at once.

Components are rounded down to whole numbers after scaling, so scores are exact and
ties are real.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from headway.sources.store import checkpointed

#: Most rows of a bucket, fewest where more buckets would keep more cores busy, and anchors that one task compares with it.
BUCKET_ROWS, LEAST_ROWS, ANCHOR_ROWS = 65_536, 4096, 65_536
#: Coordinates whose ranges are intersected, and the share of a bucket up to which that pays.
FOCUS, WORTHWHILE = 4, 0.5


def matrix(vectors: pa.Array, scale: float) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), max(sizes, default=0)))
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * values.astype(np.float64))
    return out


def widened(m: np.ndarray, width: int) -> np.ndarray:
    return np.pad(m, ((0, 0), (0, width - m.shape[1])))


class Bucket:
    """Rows that are searched together: ids, labels and vectors, the longest known."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lengths = np.sqrt((vectors**2).sum(axis=1))
        self.longest = self.lengths.max(initial=0)

    @cached_property
    def lists(self) -> tuple[np.ndarray, np.ndarray]:
        """For each coordinate of the rows scaled to length 1: the order of rows, and their values in it."""
        unit = (self.vectors / np.maximum(self.lengths, 1e-300)[:, None]).T
        order = np.argsort(unit, axis=1)
        return order, np.take_along_axis(unit, order, axis=1)

    def candidates(self, anchor: np.ndarray, threshold: float) -> np.ndarray | None:
        """Rows that may score ``threshold`` or more, or None where that could be most of them."""
        length = np.sqrt((anchor**2).sum())
        if threshold <= 0 or not length:
            return None
        cosine = threshold / (length * self.longest) if self.longest else 2.0
        if cosine > 1 + 1e-9:
            return np.zeros(0, np.int64)
        widest, unit = np.arccos(min(1.0, cosine)) + 1e-6, anchor / length
        order, values = self.lists
        ranges = []
        for f in np.argsort(-np.abs(unit))[:FOCUS]:
            angle = np.arccos(np.clip(unit[f], -1, 1))
            low, high = np.cos(min(np.pi, angle + widest)), np.cos(max(0.0, angle - widest))
            ranges.append((*np.searchsorted(values[f], [low - 1e-9, high + 1e-9]), f))
        ranges.sort(key=lambda r: r[1] - r[0])
        if ranges[0][1] - ranges[0][0] > WORTHWHILE * len(self.ids):
            return None
        inside = np.zeros(len(self.ids), np.int8)
        for first, end, f in ranges:
            inside[order[f, first:end]] += 1
        return np.flatnonzero(inside == len(ranges))

    def scores(self, anchors: np.ndarray, thresholds: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(anchor, rows, scores)`` for every anchor, with all rows that reach its threshold and perhaps others."""
        dense = []
        for n, (anchor, threshold) in enumerate(zip(anchors, thresholds)):
            rows = self.candidates(anchor, threshold)
            if rows is None:
                dense.append(n)
            elif len(rows):
                yield n, rows, products(anchors[n : n + 1], self.vectors[rows])[0]
        everything = np.arange(len(self.ids))
        for at in range(0, len(dense), 64):
            some = dense[at : at + 64]
            yield from ((n, everything, s) for n, s in zip(some, products(anchors[some], self.vectors)))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors; those beyond 64 bits count as the largest number there is."""
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:  # no sum of products is rounded
        return (a @ b.T).astype(np.int64)
    exact = np.vectorize(int, otypes=[object])
    return np.clip(exact(a) @ exact(b).T, -(2**63), 2**63 - 1).astype(np.int64)


def read(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    table = table.combine_chunks()
    vectors = table["vector"].chunk(0) if table.num_rows else pa.array([], pa.list_(pa.float64()))
    return table["id"].to_numpy(), table["label"].to_numpy(), matrix(vectors, scale)


def bucket_and_anchors(rows: pa.Table, anchors: pa.Table, scale: float) -> tuple[Bucket, np.ndarray, np.ndarray, np.ndarray]:
    """Both sides of one comparison, their vectors of equal width."""
    ids, labels, vectors = read(rows, scale)
    anchor_ids, anchor_labels, wanted = read(anchors, scale)
    width = max(vectors.shape[1], wanted.shape[1])
    return Bucket(ids, labels, widened(vectors, width)), anchor_ids, anchor_labels, widened(wanted, width)


def best_first(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def nearest(rows: pa.Table, anchors: pa.Table, scale: float, k: int) -> pa.Table:
    """The ``k`` best rows of a bucket with each anchor's own label, the anchor left out."""
    bucket, anchor_ids, anchor_labels, vectors = bucket_and_anchors(rows, anchors, scale)
    least = np.full(len(vectors), -np.inf)
    for label in np.unique(anchor_labels):  # the k-th best of a label's first rows is a threshold for the others
        mine, first = np.flatnonzero(anchor_labels == label), np.flatnonzero(bucket.labels == label)[: 64 * (k + 1)]
        if len(first) > k:
            least[mine] = np.sort(products(vectors[mine], bucket.vectors[first]), axis=1)[:, -k - 1]
    found = []
    for n, at, scores in bucket.scores(vectors, least):
        fit = (bucket.labels[at] == anchor_labels[n]) & (bucket.ids[at] != anchor_ids[n])
        at, scores = at[fit], scores[fit]
        if len(at) > k:
            fit = scores >= np.partition(scores, -k)[-k]
            at, scores = at[fit], scores[fit]
        order = best_first(bucket.ids[at], scores)[:k]
        found.append((np.full(len(order), anchor_ids[n]), bucket.ids[at[order]], scores[order]))
    return columns(found, ["anchor_id", "positive_id", "positive_score"])


def confusing(rows: pa.Table, anchors: pa.Table, scale: float, k: int, percent: int) -> pa.Table:
    """The ``k`` best rows of a bucket with another label, at or just below the score of each positive of each anchor."""
    bucket, anchor_ids, anchor_labels, vectors = bucket_and_anchors(rows, anchors, scale)
    positives = [(np.array([p["positive_id"] for p in r]), np.array([p["positive_score"] for p in r], np.int64)) for r in anchors["positives"].to_pylist()]
    # no negative fits a positive below zero, whose range is empty
    low = np.array([min((s for s in scores.tolist() if s >= 0), default=2**63) * percent / 100 for _, scores in positives])
    found = []
    for n, at, scores in bucket.scores(vectors, low):
        ids, highest = positives[n][0], positives[n][1]
        fit = (bucket.labels[at] != anchor_labels[n]) & (scores >= low[n]) & (scores <= highest.max())
        at, scores = at[fit], scores[fit]
        order = best_first(bucket.ids[at], scores)
        at, scores = at[order], scores[order]
        for positive, top in zip(ids, highest):
            first = np.searchsorted(-scores, -top)
            fit = first + np.flatnonzero([100 * int(s) >= percent * int(top) for s in scores[first : first + k]])
            m = len(fit)
            found.append((np.full(m, anchor_ids[n]), np.full(m, positive), np.full(m, top), bucket.ids[at[fit]], scores[fit]))
    return columns(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def columns(found: list[tuple], names: list[str]) -> pa.Table:
    made = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * len(names)
    return pa.table([pa.array(c, pa.int64()) for c in made], names)


def mine(
    rows: DataFrame,
    anchor_every: int = 100,
    positives: int = 5,
    negatives: int = 5,
    percent: int = 80,
    scale: float = 256,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for all anchors.

    Anchors are the rows whose key is divisible by ``anchor_every``.  A score is the
    inner product with the anchor after each component was multiplied by ``scale`` and
    rounded down; higher scores come first, then smaller keys.  An anchor's positives are
    its first other rows of the same label.  Each positive gets the first rows of other
    labels that score at most as high and at least ``percent`` hundredths of it.

    Rows with a null key, label or vector, or with a component that is null or not
    finite, take no part.  Of several rows with one key, the one with the least label and
    then the least vector counts.  Vectors of unequal length are filled up with zeros.
    Other columns of ``rows`` are not read.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    single = usable.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    length = F.aggregate("row.vector", F.lit(0.0), lambda s, x: s + x * x)
    single = checkpointed(single.select("id", "row.*", length.alias("length")))

    count = single.count()
    buckets = max(1, -(-count // BUCKET_ROWS), min(spark.sparkContext.defaultParallelism, count // LEAST_ROWS))
    chunks = 1 + count // anchor_every // ANCHOR_ROWS
    chunk = F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int")  # of one type on both sides, or equal values hash apart
    dealt = single.repartitionByRange(buckets, "label", F.desc("length"), "id").withColumn("bucket", F.spark_partition_id())
    dealt = checkpointed(dealt.drop("length"))
    sides = dealt.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).groupBy("bucket", "chunk")
    renewed = [F.col(c).alias(c) for c in ("id", "label", "vector")]  # columns of their own, for Spark to tell the two sides apart
    anchors = dealt.filter(F.col("id") % anchor_every == 0).select(*renewed, chunk.alias("chunk"))

    own = anchors.join(dealt.select("label", F.col("bucket").alias("bucket")).distinct(), "label")
    near = sides.cogroup(own.groupBy("bucket", "chunk")).applyInArrow(
        lambda r, a: nearest(r, a, scale, positives), "anchor_id long, positive_id long, positive_score long"
    )
    order = W.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    first = near.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= positives)
    listed = first.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    every = anchors.join(listed.withColumnRenamed("anchor_id", "id"), "id").withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    hard = sides.cogroup(every.groupBy("bucket", "chunk")).applyInArrow(
        lambda r, a: confusing(r, a, scale, negatives, percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    order = W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
