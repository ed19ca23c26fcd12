"""Training batches of sequences padded to optimal length buckets.

Documents are cut into sequences of at most the model's context.  Every sequence is
padded to the upper bound of its bucket, and a batch holds as many sequences of one
bucket as a token budget allows.  The bounds come from dynamic programming over
the histogram of all lengths, which has at most one row per length: no other
choice of as many buckets pads less.

Batches are numbered by position within a bucket.  Buckets are dealt to slots by a
hash and each slot is numbered by itself, from the total of the slots before it, so
no task ever holds a whole bucket and only a bucket's last batch can be short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from headway.sources.store import checkpointed

#: Longest sequence, tokens in a batch with padding, and number of buckets.
CONTEXT, BATCH_TOKENS, BUCKETS = 2048, 65_536, 16
#: Sequences that one slot holds on average.
SLOT_ROWS = 200_000


def bucket_bounds(counts: dict[int, int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most so many length buckets that pad the fewest tokens in total."""
    lengths = np.array(sorted(counts), np.int64)
    if not len(lengths):
        return []
    number = np.cumsum([0, *(counts[n] for n in lengths.tolist())])
    # best[k]: padded tokens when the k shortest lengths are dealt with; a bucket from j to k holds
    # number[k] - number[j] sequences of lengths[k - 1] tokens.
    best, came = np.full(len(lengths) + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, len(lengths))):
        after, source = best.copy(), np.full(len(lengths) + 1, -1)
        for k in range(1, len(lengths) + 1):
            cost = best[:k] + (number[k] - number[:k]) * float(lengths[k - 1])
            j = int(cost.argmin())
            if cost[j] < after[k]:
                after[k], source[k] = cost[j], j
        best = after
        came.append(source)
    bounds, k = [], len(lengths)
    for source in reversed(came):
        if source[k] >= 0:
            bounds.append(int(lengths[k - 1]))
            k = source[k]
    return sorted(bounds)


def word_tokens(text: Column) -> Column:
    """Length of a text in white-space words and one end token; a null text has the end token alone."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)) + 1


def pack(
    docs: DataFrame,
    key: str = "doc_id",
    tokens: Column | None = None,
    context: int = CONTEXT,
    batch_tokens: int = BATCH_TOKENS,
    buckets: int = BUCKETS,
) -> DataFrame:
    """One row per sequence: ``(key, start, length, padded, batch, place)``.

    A sequence is ``length`` tokens of a document from token ``start``; it stands at
    ``place`` in ``batch``, numbered within the bucket of sequences ``padded`` to the
    same length.  ``tokens`` is the length of a document, ``word_tokens`` of ``text``
    unless given; documents of no or null length have no sequence.  Repeated rows
    are packed as often as they occur.
    """
    length = (word_tokens(F.col("text")) if tokens is None else tokens).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(context).cast("long"))
    cut = docs.select(F.col(key), length.alias("n")).filter("n > 0").withColumn("start", F.explode(starts))
    cut = checkpointed(cut.select(key, "start", F.least(F.col("n") - F.col("start"), F.lit(context)).alias("length")))

    histogram = {r[0]: r[1] for r in cut.groupBy("length").count().collect()}
    bounds = bucket_bounds(histogram, buckets)
    padded = F.element_at(F.filter(F.lit(bounds).cast("array<long>"), lambda b: b >= F.col("length")), 1)
    slots = 1 + sum(histogram.values()) // SLOT_ROWS
    dealt = cut.withColumn("padded", padded).withColumn("slot", F.pmod(F.xxhash64(key, "start"), F.lit(slots)))
    before = W.partitionBy("padded").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)
    totals = dealt.groupBy("padded", "slot").count().select("padded", "slot", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    numbered = dealt.withColumn("n", F.row_number().over(W.partitionBy("padded", "slot").orderBy(key, "start")) - 1)
    position, size = F.col("before") + F.col("n"), F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("padded")))
    return numbered.join(totals, ["padded", "slot"]).select(
        key, "start", "length", "padded", F.floor(position / size).alias("batch"), F.pmod(position, size).alias("place")
    )
