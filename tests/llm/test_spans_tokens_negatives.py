"""Personal data, aligned tokens and hard negatives against plain restatements, on small made-up rows."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest

from headway.llm import alignment, negatives, personal
from tests.conftest import rows

# Personal data: every name, number and address here is made up for the test ---------

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(d) for d in re.sub("[^0-9]", "", text)]
    if kind == "card":
        doubled = [d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return {"email": True, "ip": kind == "ip" and max(map(int, text.split("."))) <= 255, "phone": 10 <= len(digits) <= 15}[kind]


def plain_spans(text):
    found = [(m.start(), list(PLAIN).index(k), m.end()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]
    return [(start, list(PLAIN)[k], end) for start, k, end in sorted(found)]


def test_unannounced_data_is_what_the_patterns_match():
    random.seed(1)
    parts = ["1", "2", "55", "255", ".", "@", "+", " ", "-", "a", "é", "(", ")", "://", "4539578763621486", "\n"]
    automaton = personal.anchors()
    for _ in range(20_000):
        text = "".join(random.choices(parts, k=random.randint(0, 25)))
        assert [s for s in personal.spans(text, automaton) if s[1] in PLAIN] == plain_spans(text), text


@pytest.mark.parametrize(("text", "found"), [
    ("IBAN: DE89 3704 0044 0532 0130 00 IS MINE", [("iban", "DE89 3704 0044 0532 0130 00")]),
    ("iban DE88 3704 0044 0532 0130 00", []),  # wrong check digits
    ("Acct. is open. Account no. 12-345678", [("account", "12-345678")]),
    ("SSN 123-45-6789, ssn 000-45-6789", [("ssn", "123-45-6789")]),
    ('İ TOKEN = "9233a8ecf7c5b09f"', [("secret", "9233a8ecf7c5b09f")]),
    ("the token was lost; mytoken = abcdef1234567890", []),
    ("see ftp://ann:pw1@files.example/x or http://example.org/a", [("login", "ftp://ann:pw1@files.example"), ("email", "pw1@files.example")]),
    ("1." * 50_000 + "@" * 50_000 + "+1" + " " * 50_000, [("ip", "1.1.1.1")] * 12_500),
])
def test_announced_data_and_long_runs(text, found):
    assert [(k, text[s:e]) for s, k, e in personal.spans(text, personal.anchors())] == found


def test_personal_columns(spark):
    docs = spark.createDataFrame([(1, "😀 ann@example.org or +1 (309) 555-7741", 5), (2, None, 5), (2, None, 5), (None, "", None)], "doc_id long, text string, PERSONAL int")
    found = rows(personal.with_personal_data(docs), "doc_id")
    assert [[tuple(s.values()) for s in r["personal"]] for r in found] == [[("email", 2, 17), ("phone", 21, 38)], [], [], []]
    assert [r["redacted"] for r in rows(personal.without_personal_data(docs), "doc_id")] == ["😀 <email> or <phone>", None, None, ""]
    assert personal.with_personal_data(docs.limit(0)).count() == 0


# Tokens of two tokenizers -------------------------------------------------------------


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.load(f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")


def restated(text, tokenizers, vocabularies):
    """Tokens of both sides between the offsets at which both end, by sets of offsets."""
    sides = []
    for t, names in zip(tokenizers, vocabularies):
        at, ends = 0, {}
        ids = t.encode([text])[0] if text else []
        for n, i in enumerate(ids):
            at += len(names[i])
            ends[at] = n + 1
        sides.append((ids, ends, b"".join(names[i] for i in ids)))
    if not text or not sides[0][2] == sides[1][2] == b" " + text.encode():
        return []
    (a, ends_a, _), (b, ends_b, _) = sides
    cuts = [(0, 0)] + [(ends_a[e], ends_b[e]) for e in sorted(ends_a.keys() & ends_b.keys())]
    return [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]


def test_aligned_tokens(spark, tokenizers, workdir):
    random.seed(4)
    parts = ["unbelievable", " ", "  ", "\n", "naïve", "中文字", "😀", "<|endoftext|>", "</s>", "<0x41>", "\0", "12345", "don't", "é", "ﬁ"]
    texts = [None, "", " ", "▁", "a▁b", "word " * 20_000] + ["".join(random.choices(parts, k=random.randint(1, 30))) for _ in range(150)]
    texts += texts[-20:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "N_A")
    assert "n_a" in alignment.align(docs, tokenizers).columns and "N_A" not in alignment.align(docs, tokenizers).columns
    aligned = alignment.align(docs.withColumnRenamed("N_A", "doc_id"), tokenizers)
    aligned.write.parquet(f"{workdir}/aligned")
    aligned = spark.read.parquet(f"{workdir}/aligned")
    got, counted = rows(aligned.withColumn("groups", alignment.read_groups(aligned["groups"])), "doc_id"), rows(alignment.with_link_counts(aligned, tokenizers), "doc_id")

    vocabularies = [t.token_bytes() for t in tokenizers]
    groups = [restated(t, tokenizers, vocabularies) for t in texts]
    assert [[(g["a"], g["b"]) for g in r["groups"]] for r in got] == groups
    assert [(r["n_a"], r["n_b"], r["n_groups"]) for r in got] == [(*(sum(len(g[side]) for g in told) for side in (0, 1)), len(told)) for told in groups]
    count = collections.Counter((a[-1], b[-1]) for told in groups for a, b in told)
    highest = collections.Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    for r, told in zip(counted, groups):
        links = [(a[-1], b[-1]) for a, b in told]
        assert (r["n_links"], r["count_sum"]) == (len(links), sum(count[x] for x in links))
        assert r["n_best"] == sum(count[x] == highest[x[1]] for x in links)
    assert alignment.with_link_counts(aligned.limit(0), tokenizers).count() == 0


def test_byte_level_tokens_are_those_of_the_defining_library(tokenizers):
    from tokenizers import Tokenizer

    random.seed(7)
    parts = [" ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2003", "\u3000", "\x1c", "\x85", "a", "don't", "'LL", "'s", "١٢", "½", "é", "e\u0301", "中文", "ß", "_", "...", "😀", "\0", "<|endoftext|>"]
    texts = ["".join(random.choices(parts, k=random.randint(1, 20))) for _ in range(5000)] + ["ab" * 50_000, "中" * 50_000]
    other = Tokenizer.from_str(tokenizers[0].definition)
    other.encode_special_tokens = True
    assert tokenizers[0].encode(texts) == [e.ids for e in other.encode_batch([" " + t for t in texts], add_special_tokens=False)]


def test_groups_break_where_both_sides_end():
    order, group = alignment.coalesced(np.array([0, 3, 5, 0, 2, 5]), np.array([3, 5, 9, 2, 5, 9]))
    assert order.tolist() == [0, 3, 4, 1, 2, 5] and group.tolist() == [0, 0, 0, 0, 1, 1]
    assert [x.tolist() for x in alignment.overlaps(np.array([3, 5, 9]), np.array([2, 5, 9]))] == [[0, 0, 1, 2], [0, 1, 1, 2]]


# Hard negatives ---------------------------------------------------------------------------


def hard_negatives(data, every):
    kept = {}
    for key, label, vector in data:
        if None not in (key, label, vector) and all(x is not None and np.isfinite(x) for x in vector):
            row = (label, vector)
            kept[key] = min(kept.get(key, row), row)
    told = {k: (label, [int(np.floor(256 * x)) for x in v]) for k, (label, v) in kept.items()}
    for a, (label, vector) in told.items():
        if a % every == 0:
            order = sorted((-sum(x * y for x, y in zip(vector, v)), k) for k, (_, v) in told.items())
            for score, p in [(-s, k) for s, k in order if told[k][0] == label and k != a][:5]:
                fit = [(-s, k) for s, k in order if told[k][0] != label and 80 * score <= -100 * s <= 100 * score][:5]
                yield from ((a, p, n + 1, k, score, s) for n, (s, k) in enumerate(fit))


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives(spark, monkeypatch, spread):
    monkeypatch.setattr(negatives, "BUCKET_ROWS", 70)
    monkeypatch.setattr(negatives, "ANCHOR_ROWS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    data = [(n, int(rng.integers(4)), (centres[n % 6] + spread * rng.normal(size=8)).tolist()) for n in range(400)]
    data += [(400 + n, *data[n][1:]) for n in range(30)] + data[:30]  # equal vectors tie, repeated rows count once
    data += [(900, None, [1.0]), (901, 1, None), (902, 1, [float("nan")]), (903, 1, [None]), (904, 1, [float("inf")]), (None, 1, [1.0]), (910, 1, []), (920, 2, [3.0]), (930, 9, [1e12, 2.0])]
    df = spark.createDataFrame([(*r, "x") for r in data], "vec_id long, label int, embedding array<double>, LENGTH string")
    got = sorted(tuple(r.values()) for r in rows(negatives.mine(df, anchor_every=10)))
    assert got == sorted((a, p, r, k, s, t) for a, p, r, k, s, t in hard_negatives(data, 10))
    assert negatives.mine(df.limit(0)).count() == 0


def test_pruning_leaves_few_rows_and_loses_none():
    rng = np.random.default_rng(6)
    centres = np.eye(16)[:12] + rng.normal(size=(12, 16)) / 10
    vectors = np.floor(256 * (centres[rng.integers(12, size=3000)] + rng.normal(size=(3000, 16)) / 50))
    bucket = negatives.Bucket(np.arange(3000), np.zeros(3000, int), vectors)
    for anchor in vectors[:50]:
        threshold = 0.9 * anchor @ anchor
        found = bucket.candidates(anchor, threshold)
        assert set(np.flatnonzero(vectors @ anchor >= threshold)) <= set(found) and len(found) < 600
