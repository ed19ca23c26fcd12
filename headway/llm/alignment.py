"""Tokens of two tokenizers matched up over the same texts.

Models with different tokenizers can only be compared, or one taught by the other,
where their tokens cover the same bytes.  Every token is an interval of bytes.  All
tokens of many texts are sorted by start; where one starts at or after the end of
all before it, a new group begins.  A group thus holds the fewest tokens of both sides
that cover the same bytes.  Within it, the tokens that overlap are paired, and pairs
that end together are links, the places where both models predict what comes next.

Of two tokens that end together one is a suffix of the other.  A corpus of any size
therefore has no more different links than the two vocabularies have bytes, so their
counts fit on one machine.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from headway.llm.words import add_columns, other_columns, quoted, slices

#: What ``align`` adds to a table.
COLUMNS = "n_a long, n_b long, n_groups long, groups string, links array<int>"
#: Text that is tokenized at a time; tokenizers need some hundred bytes for each of it.
SLICE_BYTES = 256 << 10
#: How byte-level tokenizers split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if it shows, else the next free one."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(hidden)}


@dataclass
class ByteLevel:
    """A byte-level BPE tokenizer whose tokens are numbered in the order of their merges, from the text of its JSON file."""

    definition: str

    @cached_property
    def tokenizer(self) -> tiktoken.Encoding:
        ranks = {token: n for n, token in enumerate(self.token_bytes())}
        return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})

    def token_bytes(self) -> list[bytes]:
        letters, vocabulary = byte_letters(), json.loads(self.definition)["model"]["vocab"]
        return [bytes(letters[c] for c in token) for token in sorted(vocabulary, key=vocabulary.get)]

    def __reduce__(self):  # tasks make their own tokenizer
        return ByteLevel, (self.definition,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.tokenizer.encode_ordinary(" " + t) for t in texts]


@dataclass
class Pieces:
    """A SentencePiece tokenizer, from the bytes of its model file.  It puts a space before each text by itself."""

    model: bytes

    @cached_property
    def tokenizer(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    def token_bytes(self) -> list[bytes]:
        t = self.tokenizer
        names = [t.id_to_piece(n) for n in range(t.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if t.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(names)]

    def __reduce__(self):
        return Pieces, (self.model,)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


def load(a: str, b: str) -> tuple[ByteLevel, Pieces]:
    """The tokenizers in a byte-level JSON file and a SentencePiece model file.

    Tasks get the definitions with their code, so only this machine needs the files.
    """
    with open(a, encoding="utf-8") as first, open(b, "rb") as second:
        return ByteLevel(first.read()), Pieces(second.read())


def possible_links(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All ``(token of a, token of b)`` of which one is a suffix of the other, as ``a * len(b) + b`` in ascending order."""
    ids_a, ids_b = {}, {}
    for ids, tokens in ((ids_a, a), (ids_b, b)):
        for n, token in enumerate(tokens):
            if token:
                ids.setdefault(token, []).append(n)
    found = [n * len(b) + m for n, t in enumerate(a) for cut in range(len(t)) for m in ids_b.get(t[cut:], ())]
    found += [n * len(b) + m for m, t in enumerate(b) for cut in range(1, len(t)) for n in ids_a.get(t[cut:], ())]
    return np.array(sorted(found), np.int64)


def coalesced(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of intervals by start, and the group of each in that order: runs that no point cuts without cutting an interval."""
    order = np.lexsort((starts,))
    reached = np.maximum.accumulate(ends[order])
    opens = np.ones(len(order), bool)
    opens[1:] = starts[order][1:] >= reached[:-1]
    return order, np.cumsum(opens) - 1


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of tokens that share bytes, for the ends of two rows of tokens that cover the same bytes."""
    first = np.searchsorted(b, np.concatenate([[0], a[:-1]]), "right")
    count = np.searchsorted(b, a, "left") - first + 1
    of_a = np.repeat(np.arange(len(a)), count)
    return of_a, np.arange(len(of_a)) - np.repeat(np.cumsum(count) - count - first, count)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values if isinstance(values, pa.Array) else pa.array(values, pa.int32()))


def joined(values: np.ndarray | pa.Array, offsets: np.ndarray, separator: str) -> pa.Array:
    """The values between each two offsets as one string."""
    return pc.binary_join(lists(values, offsets).cast(pa.list_(pa.string())), separator)


def offsets_of(groups: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` groups begins in an ascending array of group numbers, and where the last ends."""
    return np.searchsorted(groups, np.arange(n + 1))


def align(docs: DataFrame, tokenizers: tuple[ByteLevel, Pieces], text: str = "text") -> DataFrame:
    """``docs`` with the tokens of each text by two tokenizers, in groups that cover the same bytes.

    ``groups`` holds their ids in order, written like ``1,2|3;4|5,6``: those of both sides
    apart by ``|``, groups by ``;`` (``read_groups`` takes it to arrays).  ``links`` holds the
    place of each link in ``possible_links``; ``n_a``, ``n_b`` and ``n_groups`` are numbers of
    tokens and groups.  A space is put before each text, and strings of special tokens
    are plain text.  Texts that are null or empty, or that a tokenizer does not give back
    byte for byte, have no tokens.  All rows are kept; input columns with the names of the
    new ones are replaced.
    """
    first, second = tokenizers
    bytes_a, bytes_b = first.token_bytes(), second.token_bytes()
    known = possible_links(bytes_a, bytes_b)
    size_a, size_b = (np.array([len(t) for t in side]) for side in (bytes_a, bytes_b))

    def compute(texts):
        told = [(n, t) for n, t in enumerate(texts.to_pylist()) if t]
        rows, ids_a, ids_b = [], [], []
        plain = [t for _, t in told]
        for (n, t), a, b in zip(told, first.encode(plain), second.encode(plain)):
            whole = b" " + t.encode()
            if b"".join([bytes_a[x] for x in a]) == whole == b"".join([bytes_b[x] for x in b]):
                rows.append(n)
                ids_a.append(a)
                ids_b.append(b)
        count = np.zeros((2, len(texts)), np.int64)
        count[:, rows] = [[len(x) for x in ids_a], [len(x) for x in ids_b]]
        a, b = (np.array(list(chain.from_iterable(side)), np.int64) for side in (ids_a, ids_b))
        end_a, end_b = np.cumsum(size_a[a]), np.cumsum(size_b[b])  # texts lie end to end, so no group spans two

        order, group = coalesced(np.concatenate([end_a - size_a[a], end_b - size_b[b]]), np.concatenate([end_a, end_b]))
        n_groups, of_a = int(group[-1]) + 1 if len(group) else 0, order < len(a)
        group_a, group_b = group[of_a], group[~of_a]
        with_a, with_b = overlaps(end_a, end_b)
        together = end_a[with_a] == end_b[with_b]
        with_a, with_b = with_a[together], with_b[together]

        text_a = np.repeat(np.arange(len(texts)), count[0])
        each = pc.binary_join_element_wise(joined(a, offsets_of(group_a, n_groups), ","), joined(b, offsets_of(group_b, n_groups), ","), "|")
        first_group = offsets_of(text_a[offsets_of(group_a, n_groups)[:-1]], len(texts))
        links = np.searchsorted(known, a[with_a] * len(bytes_b) + b[with_b])
        return [*count, np.diff(first_group), joined(each, first_group, ";"), lists(links, offsets_of(text_a[with_a], len(texts)))]

    return add_columns(docs, text, COLUMNS, compute, SLICE_BYTES)


def read_groups(groups: Column) -> Column:
    """``groups`` as an array of ``(a, b)``, each an array of token ids."""
    told = F.filter(F.split(groups, ";"), lambda g: g != "")
    return F.transform(told, lambda g: F.struct(*[F.split(F.substring_index(g, "|", n), ",").cast("array<int>").alias(side) for side, n in (("a", 1), ("b", -1))]))


def with_link_counts(aligned: DataFrame, tokenizers: tuple[ByteLevel, Pieces]) -> DataFrame:
    """``aligned`` with ``n_links``, ``n_best`` and ``count_sum`` in place of ``links``.

    A link counts as often as it occurs in all of ``aligned``, which is read twice and so
    should be a stored table.  ``count_sum`` adds up the counts of a text's links;
    ``n_best`` is how many of them are the commonest for their second token, ties
    included.
    """
    first, second = (t.token_bytes() for t in tokenizers)
    known = possible_links(first, second)
    told = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toArrow()
    counts = np.zeros(len(known), np.int64)
    counts[told["link"].to_numpy()] = told["count"].to_numpy()
    highest = np.zeros(len(second), np.int64)
    np.maximum.at(highest, known % len(second), counts)
    best = counts == highest[known % len(second)]

    new = T.StructType.fromDDL("n_links long, n_best long, count_sum long")
    names = other_columns(aligned, ["links", *new.names])

    def run(batches):
        for batch in chain.from_iterable(slices(b, "links", 4 << 20) for b in batches):
            links = batch.column("links")
            at = links.offsets.to_numpy()
            values = links.values.to_numpy()[at[0] : at[-1]]
            sums = [np.concatenate([[0], np.cumsum(x)])[at - at[0]] for x in (np.ones(len(values), np.int64), best[values], counts[values])]
            columns = [batch.column(n) for n in names] + [pa.array(np.diff(x), pa.int64()) for x in sums]
            yield pa.RecordBatch.from_arrays(columns, names + new.names)

    needed = aligned.select(*[quoted(n) for n in names], "links")
    return needed.mapInArrow(run, T.StructType([aligned.schema[n] for n in names] + new.fields))
