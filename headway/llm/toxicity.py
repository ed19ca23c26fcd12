"""Toxicity of documents by a factorization machine over hashed terms.

A document's terms are its words and their first few bytes, so inflected forms
of an insult share a term.  Many scripts put no spaces between words, so every few
neighbouring characters beyond ASCII are a term too.  Terms are known by 64-bit hashes; the model keeps the
fixed number of them that tell toxic documents apart best.  Besides a weight, each
term has a short vector, and the product of two terms' vectors is added for every
pair in a document: an insult next to the name of a group can count for more than
the two do apart.

The machine is fitted on a bounded sample of labelled documents and then scores
every document where it lies; the model has a fixed size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.words import LETTER_OR_DIGIT, Words, add_columns, mixed, split_words

#: Most terms that a model keeps, the documents a term must occur in, and the length of its vector.
MOST_TERMS, LEAST_DOCUMENTS, FACTORS = 4096, 5, 4
#: Leading bytes of a word that make further terms.
PREFIXES = (4, 5, 6)
#: Neighbouring characters beyond ASCII that make further terms.
CHARACTERS = (1, 2, 3)
#: Most labelled documents that a model is fitted on.
SAMPLE_ROWS = 8_000
#: Score from which a document counts as toxic.
THRESHOLD = 0.7
#: Leading bits of a hash by which unknown terms are passed over quickly.
SIEVE_BITS = 22


def characters_beyond_ascii(words: Words, size: int) -> Words:
    """Every ``size`` neighbouring characters beyond ASCII, as words that overlap."""
    starts = np.flatnonzero(words.data >= 0xC0)
    lead = words.data[starts]
    ends = starts + 2 + (lead >= 0xE0) + (lead >= 0xF0)
    run = np.cumsum(np.concatenate([[0], starts[1:] != ends[:-1]]))[: len(starts)]
    whole = np.flatnonzero(run[size - 1 :] == run[: max(0, len(run) - size + 1)])
    starts, ends = starts[whole], ends[whole + size - 1]
    return Words(words.data, words.offsets, starts, ends, np.searchsorted(starts, words.offsets))


def hashed_terms(texts: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct terms of each text, and where each text's begin (the last entry ends the last text).

    Terms are hashes; with ``known``, sorted hashes, they are places in it, and others are left out.
    """
    words = split_words(texts, LETTER_OR_DIGIT)
    found = [(words.text_of, h) for h in words.hashes(*PREFIXES)]
    if (words.data >= 0xC0).any():
        found += [(few.text_of, few.hashes()[0]) for few in (characters_beyond_ascii(words, n) for n in CHARACTERS)]
    terms = []
    if known is not None:
        sieve = np.zeros(1 << SIEVE_BITS, bool)
        sieve[known >> np.uint64(64 - SIEVE_BITS)] = True
    for kind, (of, h) in enumerate(found):
        h = mixed(h + np.uint64(kind))
        if known is not None:
            maybe = np.flatnonzero(sieve[h >> np.uint64(64 - SIEVE_BITS)])
            place = np.searchsorted(known, h[maybe])
            held = known[np.minimum(place, len(known) - 1)] == h[maybe]
            h, of = place[held].astype(np.uint64), of[maybe[held]]
        terms.append((of, h))
    of, h = (np.concatenate(x) for x in zip(*terms, strict=True))
    order = np.lexsort((h, of))
    of, h = of[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (of[1:] != of[:-1]) | (h[1:] != h[:-1])
    return h[new], np.searchsorted(of[new], np.arange(len(texts) + 1))


@dataclass
class FactorizationMachine:
    """Logistic score of ``bias + sum(weight) + sum over pairs of (vector . vector)`` of a document's terms."""

    terms: np.ndarray
    bias: float
    weight: np.ndarray
    vectors: np.ndarray

    def margin(self, terms: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The score before the logistic function, for each document."""
        out = np.full(len(first) - 1, self.bias)
        filled = np.flatnonzero(np.diff(first))
        if len(filled):
            at, vectors = first[filled], self.vectors[terms]
            pairs = (np.add.reduceat(vectors, at, axis=0) ** 2).sum(1) - np.add.reduceat((vectors**2).sum(1), at)
            out[filled] += np.add.reduceat(self.weight[terms], at) + pairs / 2
        return out


def fit(
    known: np.ndarray, terms: np.ndarray, first: np.ndarray, labels: np.ndarray, epochs: int = 10, rate: float = 0.1, decay: float = 1e-4
) -> FactorizationMachine:
    """Fits by AdaGrad on the logistic loss, in small batches drawn in a fixed random order.

    Without labels of both kinds the score is the share of toxic ones.
    """
    random = np.random.default_rng(7)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    size = len(known)
    model = FactorizationMachine(known, float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, FACTORS)))
    if labels.min(initial=1) == labels.max(initial=0):
        return model
    squares, squares_v = np.full(size, 1e-2), np.full((size, FACTORS), 1e-2)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            counts = first[batch + 1] - first[batch]
            at = np.concatenate([[0], np.cumsum(counts)])
            of = np.repeat(np.arange(len(batch)), counts)
            held = terms[np.arange(at[-1]) - np.repeat(at[:-1], counts) + np.repeat(first[batch], counts)]
            error = 1 / (1 + np.exp(-model.margin(held, at))) - labels[batch]
            used, place = np.unique(held, return_inverse=True)
            vectors = model.vectors[held]
            total = np.stack([np.bincount(of, vectors[:, k], len(batch)) for k in range(FACTORS)], 1)
            slope = np.bincount(place, error[of]) + decay * model.weight[used]
            pulls = (total[of] - vectors) * error[of, None]
            slope_v = np.stack([np.bincount(place, pulls[:, k]) for k in range(FACTORS)], 1) + decay * model.vectors[used]
            squares[used] += slope**2
            squares_v[used] += slope_v**2
            model.weight[used] -= rate * slope / np.sqrt(squares[used])
            model.vectors[used] -= rate * slope_v / np.sqrt(squares_v[used])
    return model


def learn(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """A model of ``label`` (0 or 1) from at most ``sample_rows`` labelled documents, drawn by a hash of their key.

    A key that is labelled more than once counts as toxic if any label says so;
    null keys and labels are left out.  The sample's hashed terms, a bounded
    amount, are gathered and fitted in one place.
    """
    known = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key).agg(F.max(label).alias("__label"))
    sample = known.orderBy(F.xxhash64(key), key).limit(sample_rows)
    chosen = docs.select(key, text).join(F.broadcast(sample), key)

    def terms_of(known):
        def terms(texts):
            found, first = hashed_terms(texts, known)
            return [pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found.view(np.int64)))]

        return add_columns(chosen, text, "terms array<long>", terms).select(key, "__label", "terms")

    total = sample.agg(F.count("*").alias("rows"), F.sum("__label").alias("toxic"))
    seen = terms_of(None).select("__label", F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), F.sum("__label").alias("t")
    ).filter(F.col("n") >= LEAST_DOCUMENTS)
    apart = F.pow(F.col("t") * F.col("rows") - F.col("n") * F.col("toxic"), 2) / (F.col("n") * (F.col("rows") - F.col("n") + 1))
    best = seen.join(F.broadcast(total)).select("term", apart.alias("apart")).orderBy(F.desc("apart"), "term").limit(MOST_TERMS)
    known = np.sort(best.select("term").toArrow()["term"].to_numpy().view(np.uint64))

    rows = terms_of(known).dropDuplicates([key]).toArrow().sort_by(key)
    lists = rows["terms"].combine_chunks()
    first = np.concatenate([[0], np.cumsum(np.diff(lists.offsets.to_numpy()))])
    return fit(known, lists.flatten().to_numpy(), first, rows["__label"].to_numpy().astype(float))


def with_toxicity(docs: DataFrame, model: FactorizationMachine, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is more likely toxic) and ``predicted`` (1 from ``threshold``).

    A text without words gets the score of an average document.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.__dict__)

    def scores(texts):
        machine = FactorizationMachine(**shared.value)
        score = 1 / (1 + np.exp(-machine.margin(*hashed_terms(texts, machine.terms))))
        return [score, (score >= threshold).astype(np.int32)]

    return add_columns(docs, text, "score double, predicted int", scores)
