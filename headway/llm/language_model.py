"""Log-probabilities of documents under a word model learned from the corpus.

The model is a weighted backoff automaton.  A state is the context read so far, up
to ``order - 1`` tokens that occur in the training texts.  An arc reads a token that
followed the context there; a failure arc charges for one that never did and moves on to
the next shorter context, down to the single words.  A text is scored in one pass from
left to right that carries the state.

To the counts of what followed a context, further ones are added, which the next shorter
context deals out; their number grows with the context's own count, as the variety of
what follows it does.  The weights of a state's arcs, and of all that its failure arc
leads to, thus sum to 1.

Counts cover the whole corpus and no machine holds them all.  Documents are dealt
to blocks of bounded size.  Each block counts its distinct n-grams and sends them,
as sorted hashes, to ranges of hashes where totals are summed; the totals return to
the blocks that asked, in the order asked, so that each block holds the part of the
automaton that its texts can reach.  Frequent words are merged within a block before
anything moves and their n-grams spread over all ranges.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.words import MIX, NOT_SPACE, mixed, slices, split_words

#: Tokens of the longest n-gram, and bytes of text in a block.
ORDER, BLOCK_BYTES = 3, 12 << 20
#: Added to every count of a single token.
ADDED = 0.1
#: A context that occurred c times gets ``PRIOR * c ** GROWTH`` further counts from the next shorter one.
PRIOR, GROWTH = 4.0, 0.75
#: Bits of an n-gram's key: of ten billion n-grams, fewer than one in ten million share theirs with another.
KEY_BITS = 56
#: Hash of the token that ends every text.
END = np.uint64(1)


def grams(texts, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Keys of the n-grams that end at each token, for n from 1 to ``order`` (0 where a text is too short), and each text's first token.

    Keys have ``KEY_BITS`` bits, so that they move in seven bytes; the two lowest tell n apart.
    """
    words = split_words(texts, NOT_SPACE)
    first = words.first + np.arange(len(words.first))
    tokens = np.full(first[-1], END)
    inside = np.ones(len(tokens), bool)
    inside[first[1:] - 1] = False
    tokens[inside] = words.hashes()[0]
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    keys, running = [], np.zeros(len(tokens), np.uint64)
    for n in range(order):
        before = np.zeros(len(tokens), np.uint64)
        before[1:] = running[:-1]
        running = mixed(before * MIX + tokens + np.uint64(n))
        keys.append(np.where(place >= n, running >> np.uint64(8) & ~np.uint64(3) | np.uint64(n), np.uint64(0)))
    return keys, first


def block_grams(table: pa.Table, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """``grams`` of all texts of a block, taken a few at a time."""
    parts = [grams(part["text"].combine_chunks(), order) for part in slices(table, "text", 1 << 20)]
    offsets = np.cumsum([0, *(first[-1] for _, first in parts)])
    first = np.concatenate([[0], *(f[1:] + o for (_, f), o in zip(parts, offsets, strict=False))])
    return [np.concatenate([k[n] for k, _ in parts]) for n in range(order)], first


def distinct(keys: list[np.ndarray]) -> np.ndarray:
    found = np.sort(np.concatenate(keys))
    return found[np.concatenate([found[:1] > 0, found[1:] != found[:-1]])]


def places(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each of ``keys``, in any order, would stand in ``known``, which is sorted.

    Keys are hashes and so spread evenly: their leading bits tell the place to within a few entries.
    """
    bits = max(1, len(known).bit_length())
    shift = np.uint64(KEY_BITS - bits)
    at = np.searchsorted(known >> shift, np.arange(1 << bits, dtype=np.uint64)).astype(np.int32)[keys >> shift]
    last = max(0, len(known) - 1)
    left = np.flatnonzero(known[np.minimum(at, last)] < keys)
    while len(left):
        at[left] += 1
        left = left[(at[left] <= last) & (known[np.minimum(at[left], last)] < keys[left])]
    return at


def packed(values: np.ndarray) -> bytes:
    """Numbers by bytes of equal weight, compressed."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def score(
    docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", order: int = ORDER, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``(key, n_tokens, n_known, train_tokens, base_score, score)`` for every row.

    Tokens are the white-space words of a text, A-Z lower-cased, and one end; a
    null text has the end alone.  The model learns from rows where ``training``
    holds.  ``base_score`` is the log10 probability under single tokens, each
    count raised by ``ADDED``, and ``score`` that under the automaton.  Keys
    should be distinct: rows of one key are scored in one block.
    """
    size = docs.agg(F.sum(F.octet_length(text) + 1)).first()[0] or 0
    blocks = 1 + size // block_bytes
    dealt = docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"),
        F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"),
    ).repartition(blocks, "block")

    def count(table: pa.Table) -> pa.Table:
        keys, first = block_grams(table, order)
        taught = np.repeat(table["training"].to_numpy(), np.diff(first)).astype(np.uint64)
        met = np.sort(np.concatenate([k << np.uint64(1) | taught for k in keys]))  # the lowest bit tells what counts
        met = met[np.searchsorted(met, 2) :]
        new = np.flatnonzero(np.concatenate([[True], met[1:] >> np.uint64(1) != met[:-1] >> np.uint64(1)]))
        asked, counts = met[new] >> np.uint64(1), np.add.reduceat(met & np.uint64(1), new).astype(np.uint32)
        ranges = (asked >> np.uint64(KEY_BITS - 32)) * np.uint64(blocks) >> np.uint64(32)
        cut = np.searchsorted(ranges, np.arange(blocks + 1))
        return pa.table({
            "range": pa.array(range(blocks), pa.int32()), "block": pa.array([table["block"][0].as_py()] * blocks, pa.int32()),
            "keys": [packed(asked[a:b]) for a, b in zip(cut, cut[1:], strict=False)],
            "counts": [packed(counts[a:b]) for a, b in zip(cut, cut[1:], strict=False)],
        })

    def total(table: pa.Table) -> pa.Table:
        keys = [unpacked(k.as_py(), np.uint64) for k in table["keys"]]
        known = distinct(keys)
        at = [np.searchsorted(known, k).astype(np.int32) for k in keys]
        sums = np.zeros(len(known), np.int64)
        for a, c in zip(at, table["counts"], strict=True):
            sums[a] += unpacked(c.as_py(), np.uint32)
        single = sums[known & np.uint64(3) == 0]
        return pa.table({
            "block": table["block"], "range": table["range"],
            "tokens": pa.array([int(single.sum())] * len(table), pa.int64()), "kinds": pa.array([int((single > 0).sum())] * len(table), pa.int64()),
            "counts": pa.array([packed(sums[a]) for a in at], pa.binary()),
        })

    def run(texts: pa.Table, totals: pa.Table) -> pa.Table:
        keys, first = block_grams(texts, order)
        asked = distinct(keys)
        counts = np.concatenate([unpacked(c.as_py(), np.int64) for c in totals.sort_by("range")["counts"]])
        seen = [np.where(k > 0, counts[places(asked, k)], 0) for k in keys]
        tokens, kinds = (int(totals[c].to_numpy().sum()) for c in ("tokens", "kinds"))
        base = (seen[0] + ADDED) / (tokens + ADDED * (kinds + 1))
        scores = np.log10(automaton_weights(seen, first, base))
        return pa.table({
            "key": texts["key"], "n_tokens": np.diff(first), "n_known": np.add.reduceat((seen[0] > 0).astype(np.int64), first[:-1]),
            "train_tokens": np.full(len(texts), tokens), "base_score": np.add.reduceat(np.log10(base), first[:-1]),
            "score": np.add.reduceat(scores, first[:-1]),
        })

    counted = dealt.groupBy("block").applyInArrow(count, "range int, block int, keys binary, counts binary")
    totals = counted.groupBy("range").applyInArrow(total, "block int, range int, tokens long, kinds long, counts binary")
    kind = docs.schema[key].dataType.simpleString()
    fields = f"key {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    scored = dealt.groupBy("block").cogroup(totals.repartition(blocks, "block").groupBy("block")).applyInArrow(run, fields)
    return scored.withColumnRenamed("key", key)


def automaton_weights(seen: list[np.ndarray], first: np.ndarray, base: np.ndarray) -> np.ndarray:
    """The weight at which the automaton reads each token: its arc, and the failures before it.

    ``seen[n]`` is how often each token occurred after the ``n`` before it, ``base`` its
    weight without context.
    """
    begun, ended = traverse(seen, first)
    weights, failures = base, np.ones(len(base))
    for n, (short, long) in enumerate(zip(seen, seen[1:], strict=False), 1):
        context = np.maximum(np.concatenate([[0], short[:-1]]), 1)  # how often the n tokens before occurred, each time with a token after them
        added = PRIOR * context**GROWTH
        weights = np.where(ended >= n, (long + added * weights) / (context + added), weights)
        failures = np.where((begun >= n) & (ended < n), failures * added / (context + added), failures)
    return weights * failures


def traverse(seen: list[np.ndarray], first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs all texts through the automaton together, one token at a time.

    ``seen[n]`` is how often each token occurred after the ``n`` before it.  The
    results are the length of the context in which each token is met, and of the one
    that an arc reads it from after any failures.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")  # longest first: texts still being read stay in front
    begin, state = first[:-1][order], np.zeros(len(order), np.int8)
    begun, ended = np.zeros((2, first[-1]), np.int8)
    live = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)))
    for step, some in enumerate(live.tolist()):
        at, context = begin[:some] + step, state[:some]
        begun[at] = context
        for n in range(len(seen) - 1, 0, -1):
            context -= (context == n) & (seen[n][at] == 0)
        ended[at] = context
        np.minimum(context + ((context > 0) | (seen[0][at] > 0)), len(seen) - 1, out=context)
    return begun, ended
