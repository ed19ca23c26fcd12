"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; each is the majority vote of that bit over the hashes
of a text's word shingles, so texts that share most shingles differ in few bits.
Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and
linked documents form groups.

Equal fingerprints are merged first, so a text copied a million times is one
point.  Distances over all 64 bits lie close together, so a tree over them would
copy most points to both sides of every boundary.  The bits are therefore cut into
blocks, one more than ``max_bits``: a close pair agrees fully on one of them.  A
vantage-point tree per block, grown on a bounded sample, deals the points to shards
by their distances within the block, where a close pair is never parted.  Points that
agree on the whole block are divided by all bits, and those within ``max_bits`` of
a boundary then go to both sides, as the triangle inequality asks.

Each shard searches its own tree and returns a spanning forest instead of all
pairs, and the forests are joined into groups by star contraction on Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.words import NOT_SPACE, add_columns, quoted, split_words
from headway.sources.store import checkpointed

#: Points that a shard holds of its own, on average, and the most shards there are of a block.
SHARD_POINTS, MOST_SHARDS = 50_000, 1 << 14
#: Points sampled for each shard to place the vantage points.
SAMPLE_PER_SHARD = 64
#: Below so many points a tree's leaf compares all of them.
LEAF = 64
#: Most blocks that the bits are cut into.
MOST_BLOCKS = 8
#: A boundary is of use if neither side gets a larger share of the points.
LARGEST_SIDE = 0.95
#: Close pairs that are held before they are merged into groups.
HELD_PAIRS = 1 << 22


def text_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Signed 64-bit SimHash of each text; zero for a text without words."""
    words = split_words(texts, NOT_SPACE)
    inside = NOT_SPACE[words.data]
    inside[words.ends] = True
    words.data[words.ends] = 32  # words one space apart: a shingle is then one run of bytes
    data = words.data[inside].tobytes()
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    ends = starts + sizes

    count, word = words.counts, np.arange(len(sizes))
    last = np.repeat(words.first[1:], count)
    short = (np.repeat(count, count) < shingle_words) & (word == np.repeat(words.first[:-1], count))
    full = (word + shingle_words <= last) | short
    last = np.minimum(word + shingle_words, last) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], 42) for a, b in zip(starts[full].tolist(), ends[last[full]].tolist(), strict=True)), np.uint64
    )
    shingles = np.where(count < shingle_words, np.minimum(count, 1), count - shingle_words + 1)
    out = np.zeros(len(texts), np.uint64)
    first = np.concatenate([[0], np.cumsum(shingles)])
    filled = np.flatnonzero(shingles)
    for bit in range(64 if len(filled) else 0):
        votes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first[filled])
        out[filled] |= (2 * votes > shingles[filled]).astype(np.uint64) << np.uint64(bit)
    return out.view(np.int64)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the SimHash of its text as a signed long.

    Words end at ASCII white space and A-Z are lower-cased.  A text of fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    return add_columns(docs, text, "fingerprint long", lambda t: [text_fingerprints(t, shingle_words)])


def distance(a: np.ndarray, b: np.ndarray, mask: np.uint64) -> np.ndarray:
    """Bits of ``mask`` in which fingerprints differ."""
    return np.bitwise_count((a ^ b) & mask).view(np.int8)


def measures(max_bits: int) -> list[list[tuple[np.uint64, int]]]:
    """For each block of bits: its mask and how far apart a close pair can be within it, then the same for all bits.

    Of ``n`` blocks one holds at most ``max_bits // n`` of the differing bits.
    """
    n = min(max_bits + 1, MOST_BLOCKS)
    edges = [64 * k // n for k in range(n + 1)]
    masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:], strict=False)]
    return [[(mask, max_bits // n), (np.uint64(2**64 - 1), max_bits)] for mask in masks]


@dataclass(frozen=True)
class Boundary:
    """A sphere around a vantage point; points within ``reach`` of it may have a partner on the other side."""

    point: np.uint64
    mask: np.uint64
    radius: int
    reach: int

    def sides(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which points lie inside, which may have a partner inside, and which may have one outside."""
        d = distance(points, self.point, self.mask)
        return d <= self.radius, d <= self.radius + self.reach, d > self.radius - self.reach


def boundary(points: np.ndarray, ways: list[tuple[np.uint64, int]]) -> Boundary | None:
    """Of spheres around a few points, the one that divides all best; None if none does.

    ``ways`` are tried in turn, each a mask and the reach of a close pair under it.
    """
    for mask, reach in ways:
        tried = []
        for point in points[:: max(1, len(points) // 8)][:8]:
            sphere = Boundary(point, mask, int(np.median(distance(points, point, mask))), reach)
            tried.append((max(map(np.count_nonzero, sphere.sides(points)[1:])), sphere))
        size, best = min(tried, key=lambda t: t[0])
        if size <= LARGEST_SIDE * len(points):
            return best
    return None


def grow(sample: np.ndarray, ways: list[tuple[np.uint64, int]]):
    """A tree of (boundary, inner, outer) whose leaves, None, hold a shard's share of the sample each."""
    found = boundary(sample, ways) if len(sample) > SAMPLE_PER_SHARD else None
    if found is None:
        return None
    inner = found.sides(sample)[0]
    return found, grow(sample[inner], ways), grow(sample[~inner], ways)


def route(tree, points: np.ndarray):
    """(index of point, leaf, whether the point belongs there) for every leaf where a point may have a partner."""
    stack = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, leaf, at, own = stack.pop()
        if node is None:
            yield at, np.full(len(at), leaf), own
        elif len(at):
            sphere, inner, outer = node
            inside, near, far = sphere.sides(points[at])
            stack.append((inner, 2 * leaf, at[near], (own & inside)[near]))
            stack.append((outer, 2 * leaf + 1, at[far], (own & ~inside)[far]))


def close_pairs(members: np.ndarray, queries: np.ndarray, ways: list[tuple[np.uint64, int]]):
    """Index pairs (member, query) that are close by all bits, by a vantage-point tree over the members.

    Pairs that are further apart than the first of ``ways`` allows may be left out.
    """
    every, reach = ways[-1]
    stack = [(np.arange(len(members)), np.arange(len(queries)))]
    while stack:
        m, q = stack.pop()
        if not len(m) or not len(q):
            continue
        found = boundary(members[m], ways) if len(m) > LEAF else None
        if found is None:
            step = max(1, (1 << 20) // len(m))
            for k in range(0, len(q), step):
                i, j = np.nonzero(distance(members[m][:, None], queries[q[k : k + step]][None, :], every) <= reach)
                yield m[i], q[k + j]
            continue
        inside = found.sides(members[m])[0]
        _, near, far = found.sides(queries[q])
        stack += [(m[inside], q[near]), (m[~inside], q[far])]


def merged(label: np.ndarray, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each point's label, the smallest point of its group, after groups that ``pairs`` link have become one."""
    a, b = (label[np.concatenate(side)] for side in zip(*pairs, strict=True))
    a, b = a[a != b], b[a != b]
    top = np.arange(len(label))
    while True:
        before, low = top.copy(), np.minimum(top[a], top[b])
        for side in (a, b):
            np.minimum.at(top, top[side], low)
            np.minimum.at(top, side, low)
        top = top[top]
        if np.array_equal(before, top):
            return top[label]


def forest(members: np.ndarray, queries: np.ndarray, ways: list[tuple[np.uint64, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Links (point, smallest point of its local group) that connect all close pairs of a shard."""
    points, at = np.unique(np.concatenate([members, queries]), return_inverse=True)
    label, held, size = np.arange(len(points)), [], 0
    for i, j in close_pairs(members, queries, ways):
        held.append((at[: len(members)][i], at[len(members) :][j]))
        size += len(i)
        if size >= HELD_PAIRS:
            label, held, size = merged(label, held), [], 0
    if held:
        label = merged(label, held)
    moved = label != np.arange(len(points))
    return points[moved], points[label[moved]]


def close_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart."""
    shards = min(MOST_SHARDS, 1 + points.count() // SHARD_POINTS)
    drawn = points.select("fingerprint").orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE_PER_SHARD * shards)
    sample = drawn.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    blocks = measures(max_bits)
    trees = [grow(sample, ways) for ways in blocks]

    def deal(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for block, tree in enumerate(trees):
                at, leaf, home = (np.concatenate(x) for x in zip(*route(tree, own), strict=True)) if len(own) else (np.zeros(0, np.int64),) * 3
                shard = leaf * len(trees) + block
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard), pa.array(own[at].view(np.int64)), pa.array(home.astype(bool))], ["shard", "fingerprint", "home"]
                )

    def link(table: pa.Table) -> pa.Table:
        points, home = table["fingerprint"].to_numpy().view(np.uint64), table["home"].to_numpy()
        a, b = forest(points[home], points, blocks[table["shard"][0].as_py() % len(blocks)])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = points.select("fingerprint").mapInArrow(deal, "shard long, fingerprint long, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``(a, b)``: each linked value with the smallest value of its group, itself left out.

    Alternates two contractions until nothing changes: every neighbour larger
    than a value is hung on that value's smallest neighbour, then every smaller
    one is.  Each round is one aggregate and one join, saved to the shared
    folder, and rounds grow with the logarithm of a group's size.
    """
    links = checkpointed(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        for larger in (True, False):
            sides = links if not larger else links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            lowest = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
            joined = sides.join(lowest, "a")
            if larger:
                moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
            else:
                moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(lowest.select("a", F.col("low").alias("b")))
            links = checkpointed(moved.filter("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links
        seen = now


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``(key, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest key of the row's group, itself included.
    Null keys never name a group; a group without any other has a null id.
    """
    prints = checkpointed(with_fingerprint(docs.select(key, text), text, shingle_words).select(key, "fingerprint"))
    points = checkpointed(prints.groupBy("fingerprint").agg(F.min(key).alias("component_id")))
    tops = connected(close_links(points, max_bits))
    linked = points.join(tops.select(F.col("a").alias("fingerprint"), F.col("b").alias("top")), "fingerprint", "left").select(
        "fingerprint", "component_id", F.coalesce("top", "fingerprint").alias("top")
    )
    lowest = linked.groupBy("top").agg(F.min("component_id").alias("component_id"))
    groups = linked.select("fingerprint", "top").join(lowest, "top").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select(key, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group left, that of the smallest key.

    Rows are told apart by key and text, so rows of one key with different texts are
    judged each by its own group.  Rows with a null key stay.
    """
    row = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.xxhash64(text).alias("text"))
    groups = near_duplicates(docs.select(row.alias("__row"), text), "__row", text, shingle_words, max_bits)
    copies = groups.filter(~F.col("__row.unnamed") & (F.col("__row") != F.col("component_id"))).select("__row").distinct()
    own = F.when(F.col(key).isNull(), F.monotonically_increasing_id())  # so that unnamed rows are no copies of each other
    left = docs.withColumn("__row", row).withColumn("__own", own).join(copies, "__row", "left_anti")
    return left.dropDuplicates(["__row", "__own"]).select(*map(quoted, docs.columns))
