"""Passages of benchmarks inside training documents.

A benchmark item is cut into windows of consecutive words, and a document word is
hit when it lies in any occurrence of a window.  Each run of documents gets an
FM-index over its words: all windows are matched from their last word backwards by
ranks in a wavelet matrix, and occurrences are located from sampled suffix
positions.  Hits that overlap merge into spans, which can be cut from the text.

Only runs of words that the benchmark uses, long enough to hold a window, can hold
one, so only those are indexed; nothing else can match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.words import LETTER_OR_DIGIT, Words, add_columns, other_columns, quoted, split_words
from headway.sources.store import checkpointed

#: Consecutive words of an item that count as a copied passage.
WINDOW_WORDS = 10
#: Benchmark text that is searched for in one pass over the documents; the driver holds the windows of one block.
BLOCK_BYTES = 4 << 20
#: Every so many text positions keep their place in the suffix order.
SAMPLE_EVERY = 16


class FMIndex:
    """Full-text index of a sequence of small positive numbers; zero ends a run and is never matched."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0)
        n = len(text)
        rank, length = np.unique(text, return_inverse=True)[1], 1
        order = np.argsort(rank, kind="stable")
        while True:  # suffixes sorted by their first 1, 2, 4, ... symbols, as on a ring
            key = rank * np.int64(n) + rank[(np.arange(n) + length) % n]
            order = np.argsort(key, kind="stable")
            steps = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
            rank = np.empty(n, np.int64)
            rank[order] = steps
            length *= 2
            if steps[-1] == n - 1 or length >= n:
                break
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.sampled = np.where(order % SAMPLE_EVERY == 0, order, -1)
        self.last = last
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, n - counts[-1]))
            last = np.concatenate([last[ones == 0], last[ones == 1]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs among the first ``end`` of the last column."""
        begin = np.zeros_like(end)
        for bit, counts, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            begin = np.where(one, zeros + counts[begin], begin - counts[begin])
            end = np.where(one, zeros + counts[end], end - counts[end])
        return end - begin

    def search(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each window; rows are padded with zeros in front."""
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(self.last))
        for symbol in windows.T[::-1]:
            live = np.flatnonzero((symbol > 0) & (high > low))
            some = symbol[live]
            for bound in (low, high):
                bound[live] = self.before[np.minimum(some, len(self.before) - 1)] + np.where(
                    some < len(self.before) - 1, self.rank(some, bound[live]), 0
                )
        return low, high

    def locate(self, at: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, each followed backwards to the nearest sampled one."""
        at, steps, found = at.copy(), np.zeros(len(at), np.int64), self.sampled[at]
        while len(lost := np.flatnonzero(found < 0)):
            symbol = self.last[at[lost]]
            at[lost] = self.before[symbol] + self.rank(symbol, at[lost])
            steps[lost] += 1
            found[lost] = self.sampled[at[lost]]
        return found + steps


def runs(mask: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of true words; a run ends with its text."""
    edge = np.zeros(len(mask) + 1, bool)
    edge[first] = True
    padded = np.concatenate([[False], mask, [False]])
    return np.flatnonzero(mask & (edge[:-1] | ~padded[:-2])), np.flatnonzero(mask & (edge[1:] | ~padded[2:])) + 1


@dataclass
class Phrases:
    """Benchmark windows as numbers of their words, and the items that hold each."""

    vocabulary: np.ndarray
    windows: np.ndarray
    items: list[list[str]]

    @classmethod
    def of(cls, items: list[tuple[str, str]], window_words: int) -> Phrases:
        words = split_words(pa.array([text for _, text in items], pa.string()), LETTER_OR_DIGIT)
        hashes = words.hashes()[0]
        vocabulary = np.unique(hashes)
        numbers = np.searchsorted(vocabulary, hashes) + 1
        held: dict[tuple, set] = {}
        for (item, _), a, b in zip(items, words.first, words.first[1:], strict=False):
            for k in range(a, max(a + min(1, b - a), b - window_words + 1)):
                held.setdefault(tuple(numbers[k : min(k + window_words, b)].tolist()), set()).add(item)
        windows = np.zeros((len(held), window_words), np.int64)
        for row, window in enumerate(held):
            windows[row, window_words - len(window) :] = window
        return cls(vocabulary, windows, [sorted(x) for x in held.values()])

    def find(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Whether each word is hit, and the items found in each text."""
        hit, items = np.zeros(len(words.starts) + 1, np.int64), [set() for _ in words.counts]
        if not len(self.windows) or not len(words.starts):
            return hit[:-1] > 0, items
        hashes = words.hashes()[0]
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        begins, ends = runs(self.vocabulary[place] == hashes, words.first)
        sizes = (self.windows > 0).sum(1)
        long = ends - begins >= sizes.min()
        begins, length = begins[long], (ends - begins)[long]
        if not len(begins):
            return hit[:-1] > 0, items
        # Runs one after another, a zero between them.
        at = np.cumsum(length + 1) - length - 1
        source = np.repeat(begins - at, length + 1) + np.arange((length + 1).sum())
        body = np.ones(len(source), bool)
        body[at + length] = False
        index = FMIndex(np.where(body, place[np.minimum(source, len(place) - 1)] + 1, 0))
        low, high = index.search(self.windows)
        met = np.flatnonzero(high > low)
        times = (high - low)[met]
        window = np.repeat(met, times)
        rows = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + low[window]
        start = source[index.locate(rows)]
        np.add.at(hit, start, 1)
        np.add.at(hit, start + sizes[window], -1)
        for t, w in np.unique(np.column_stack([words.text_of[start], window]), axis=0):
            items[t].update(self.items[w])
        return np.cumsum(hit[:-1]) > 0, items


def blocks(benchmark: DataFrame) -> list[DataFrame]:
    """Ids and texts of the benchmark in blocks of about ``BLOCK_BYTES``.

    Rows with a null id or text are left out, and repeated ones count once.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").dropna().distinct()
    count = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    if count == 1:
        return [items]
    items = checkpointed(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(count))))
    return [items.filter(F.col("block") == n).drop("block") for n in range(count)]


def search_blocks(docs: DataFrame, parts: list[DataFrame], window_words: int, search: Callable[[DataFrame, int, Broadcast], DataFrame]) -> DataFrame:
    """``docs`` after ``search`` for each block's windows in turn; of several blocks, each one's result is saved before the next is loaded."""
    for n, part in enumerate(parts):
        phrases = Phrases.of(sorted(map(tuple, part.collect())), window_words)
        shared = docs.sparkSession.sparkContext.broadcast(phrases.__dict__)
        docs = search(docs, n, shared)
        if len(parts) > 1:
            docs = checkpointed(docs)
            shared.destroy()
    return docs


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside copied passages) and ``items``, the ids of the items they come from.

    Words are runs of letters, digits and what lies beyond ASCII, A-Z lower-cased.
    An item shorter than a window is one window; one without words is never found.
    A benchmark larger than ``BLOCK_BYTES`` is searched for block by block.
    """

    def search(found, n, shared):
        def hits(texts):
            words = split_words(texts, LETTER_OR_DIGIT)
            hit, items = Phrases(**shared.value).find(words)
            begins, ends = runs(hit, words.first)
            first = pa.array(np.searchsorted(begins, words.first), pa.int32())
            offset = np.repeat(words.first[:-1], np.diff(first))
            spans = pa.StructArray.from_arrays([pa.array(begins - offset), pa.array(ends - offset)], ["begin", "end"])
            return [words.counts, pa.ListArray.from_arrays(first, spans), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]

        return add_columns(found, text, f"n_words long, __spans{n} array<struct<begin:long,end:long>>, __items{n} array<string>", hits)

    parts = blocks(benchmark)
    found = search_blocks(docs, parts, window_words, search)
    spans = F.concat(*[f"__spans{n}" for n in range(len(parts))])
    hit = F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["begin"], s["end"] - 1))))
    items = F.array_sort(F.array_distinct(F.concat(*[f"__items{n}" for n in range(len(parts))])))
    kept = [quoted(c) for c in other_columns(docs, ("n_words", "n_hit", "items"))]
    return found.select(*kept, "n_words", F.size(hit).cast("long").alias("n_hit"), items.alias("items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every copied passage cut out of ``text``; texts without one are left as they are.

    Words that meet where a passage was cut are searched again, so none remains.
    """

    def search(found, n, shared):
        def cut(texts):
            phrases, out = Phrases(**shared.value), np.array(texts.to_pylist(), object)
            shorter, left = np.zeros(len(out), bool), np.arange(len(out))
            while len(left):
                words = split_words(pa.array(out[left], pa.string()), LETTER_OR_DIGIT)
                hit, _ = phrases.find(words)
                changed = set()
                for begin, end in reversed(list(zip(*runs(hit, words.first), strict=True))):
                    row = np.searchsorted(words.first, begin, "right") - 1
                    start, raw = words.starts[begin] - words.offsets[row], out[left[row]].encode()
                    out[left[row]] = (raw[:start] + raw[start + words.ends[end - 1] - words.starts[begin] :]).decode()
                    changed.add(left[row])
                left = np.array(sorted(changed), np.int64)
                shorter[left] = True
            return [pa.array(out, pa.string()), shorter]

        return add_columns(found, text, f"{quoted(text)} string, __cut{n} boolean", cut)

    parts = blocks(benchmark)
    found = search_blocks(docs, parts, window_words, search)
    # What one block's cut brought together may be a passage of another block.
    while len(parts) > 1 and not found.filter(F.greatest(*[f"__cut{n}" for n in range(len(parts))])).isEmpty():
        found = search_blocks(found, parts, window_words, search)
    return found.select(*map(quoted, docs.columns))
