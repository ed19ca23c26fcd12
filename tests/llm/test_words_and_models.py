"""Text operators against plain restatements of what they compute, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import math
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from headway.llm import chat, decontaminate, language, language_model, main_text, packing, phrases, simhash, toxicity, urls, words
from tests.conftest import rows

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up(n, seed=1, alphabet="ab cd, E\n é 中文 12"):
    random.seed(seed)
    return [None, "", " \n", "one"] + ["".join(random.choices(alphabet.split(" ") + [" "] * 4, k=random.randint(1, 60))) for _ in range(n)]


# Odd input to every operator that works on texts ---------------------------------

OPERATORS = {
    "toxicity": lambda d: toxicity.with_toxicity(d, toxicity.learn(d, d.select("doc_id", F.lit(1).alias("toxic")))),
    "language": lambda d: language.with_language(d, language.learn(d.withColumn("lang", F.lit("x")))),
    "benchmark": lambda d: decontaminate.with_benchmark_hits(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(2)),
    "cut": lambda d: decontaminate.without_benchmark(d, d.select(F.col("doc_id").alias("item_id"), "text").limit(0)),
    "phrases": phrases.with_phrase_fingerprint,
    "simhash": simhash.near_duplicates,
    "model": lambda d: language_model.score(d, F.lit(True)),
    "packing": packing.pack,
    "urls": lambda d: urls.judge_urls(d, d.limit(1).selectExpr("'com' host", "'/' path", "'block' verdict"), "text"),
    "main text": lambda d: main_text.with_main_text(d, "text"),
    "chat": lambda d: chat.format_log(d.selectExpr("doc_id conv_id", "1 message", "1L seq", "'delta' kind", "text role", "text", "score OPEN")),
    "one of each": simhash.without_near_duplicates,
}
#: Rows that come back where it is not one for each.
OTHER_COUNTS = {"packing": 12, "chat": 5, "one of each": 6}  # two texts of 6001 tokens make three sequences each


@pytest.mark.parametrize("name", OPERATORS)
def test_nulls_repeats_clashing_names_and_empty_tables(spark, name):
    long = "a b " * 3000
    data = [(1, None, 5), (2, "", 5), (3, long, 5), (3, long, 5), (4, "x", None), (None, "x", 5), (None, "x", 5), (None, None, None)]
    names = "doc_id long, text string, SCORE int, best int, `Rule.x` int, N_Words int"
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in data], names)
    made = OPERATORS[name](docs)
    assert len(made.columns) == len({c.lower() for c in made.columns})
    assert made.count() == OTHER_COUNTS.get(name, len(data))
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_models_take_repeated_rows_once(spark):
    docs = spark.createDataFrame([(n, f"word{n} other text", "x") for n in range(60)] + [(7, "word7 other text", "x")] * 500, DOCS + ", lang string")
    once, often = (language.learn(d) for d in (docs.distinct(), docs))
    assert (once.table == often.table).all()


# Near duplicates -------------------------------------------------------------------


def simhash_of(text, k=3):
    w = SPACED.findall(lower(text))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + k]).encode(), 42) for i in range(max(1, len(w) - k + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = made_up(80)
    got = simhash.text_fingerprints(pa.array(texts), 3).view(np.uint64)
    assert got.tolist() == [simhash_of(t) for t in texts]


def grouped(points, reach):
    group = list(range(len(points)))

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in itertools.combinations(range(len(points)), 2):
        if bin(points[a] ^ points[b]).count("1") <= reach:
            low, high = sorted((top(a), top(b)))
            group[high] = low
    return [top(x) for x in range(len(points))]


def test_links_across_shards_form_the_right_groups(spark, monkeypatch):
    random.seed(3)
    points = [random.getrandbits(63) for _ in range(150)]
    for p in points[:40]:  # chains of values two bits apart
        for _ in range(6):
            p ^= (1 << random.randrange(63)) | (1 << random.randrange(63))
            points.append(p)
    points = sorted(set(points))
    monkeypatch.setattr(simhash, "SHARD_POINTS", 40)
    df = spark.createDataFrame([(p,) for p in points], "fingerprint long")
    tops = {r["a"]: r["b"] for r in rows(simhash.connected(simhash.close_links(df, 2)))}
    assert [tops.get(p, p) for p in points] == [points[g] for g in grouped(points, 2)]


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{n}" for n in range(400))
    docs = spark.createDataFrame([(5, text), (2, text), (9, text + " end"), (7, "other words here"), (None, text)], DOCS)
    assert {r["doc_id"] for r in rows(simhash.without_near_duplicates(docs))} == {2, 7, None}


def test_repeated_keys_are_judged_by_their_own_texts(spark):
    first, second = (" ".join(f"{c}{n}" for n in range(400)) for c in "vw")
    docs = spark.createDataFrame([(5, first), (5, second), (3, second), (6, first), (6, first + " end"), (5, first)], DOCS)
    assert sorted((r["doc_id"], r["text"]) for r in rows(simhash.without_near_duplicates(docs))) == [(3, second), (5, first)]


@pytest.mark.parametrize("reach", [0, 2, 9])
def test_a_shard_finds_every_close_pair_in_some_block(monkeypatch, reach):
    monkeypatch.setattr(simhash, "HELD_PAIRS", 50)
    random.seed(reach)
    centre = random.getrandbits(64)  # one crowd of near copies, and values that agree on a third of the bits
    points = {centre ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 5))) for _ in range(300)}
    points |= {centre & ((1 << 22) - 1) | random.getrandbits(42) << 22 for _ in range(300)}
    points = sorted(points)
    values, pairs = np.array(points, np.uint64), []
    for ways in simhash.measures(reach):
        low, high = simhash.forest(values, values, ways)
        pairs.append((np.searchsorted(values, low), np.searchsorted(values, high)))
    assert simhash.merged(np.arange(len(points)), pairs).tolist() == grouped(points, reach)


# Benchmark passages ---------------------------------------------------------------


def benchmark_hits(text, items, k):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    w, found = word.findall(lower(text)), set()
    hit = [False] * len(w)
    for item, t in items:
        v = word.findall(lower(t))
        for a in range(max(min(1, len(v)), len(v) - k + 1)):
            for s in range(len(w) - len(v[a : a + k]) + 1):
                if w[s : s + len(v[a : a + k])] == v[a : a + k]:
                    found.add(item)
                    hit[s : s + len(v[a : a + k])] = [True] * len(v[a : a + k])
    return len(w), sum(hit), sorted(found)


@pytest.mark.parametrize("block", [8, 1 << 20])
def test_benchmark_hits(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)  # several blocks, then all in one
    random.seed(5)
    items = [(str(n), " ".join(random.choices("aa b cc d".split(), k=random.randint(0, 5)))) for n in range(3)]
    texts = made_up(40, 2, "aa b. CC d 中")
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    bench = spark.createDataFrame(items, "item_id string, text string")
    got = [(r["n_words"], r["n_hit"], r["items"]) for r in rows(decontaminate.with_benchmark_hits(docs, bench, window_words=3), "doc_id")]
    assert got == [benchmark_hits(t, items, 3) for t in texts]
    cut = decontaminate.without_benchmark(docs, bench, window_words=3)
    assert decontaminate.with_benchmark_hits(cut, bench, window_words=3).filter("n_hit > 0").count() == 0
    clean = {n for n, g in enumerate(got) if not g[1]}
    assert {r["doc_id"]: r["text"] for r in rows(cut) if r["doc_id"] in clean} == {n: texts[n] for n in clean}


def test_cuts_that_bring_a_passage_of_another_block_together(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 8)
    items = [("1", "aa bb cc"), ("2", "dd ee ff"), ("3", "gg hh ii")]
    docs = spark.createDataFrame([(1, "x aa dd gg hh ii ee ff bb cc y"), (2, None), (3, "aa dd")], DOCS)
    bench = spark.createDataFrame(items * 3, "item_id string, text string")
    assert len(decontaminate.blocks(bench)) > 1
    cut = decontaminate.without_benchmark(docs, bench, window_words=3)
    assert [r["text"] and r["text"].split() for r in rows(cut, "doc_id")] == [["x", "y"], None, ["aa", "dd"]]


# Word model -----------------------------------------------------------------------


@pytest.mark.parametrize("order", [2, 3])
def test_word_model(spark, order):
    texts = made_up(60, 4, "the cat sat on mats")
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    got = rows(language_model.score(docs, F.col("doc_id") % 5 != 0, order=order, block_bytes=300), "doc_id")
    tokens = [[*SPACED.findall(lower(t)), None] for t in texts]
    counts = collections.Counter(w for n, t in enumerate(tokens) if n % 5 for w in t)
    total = sum(counts.values())
    for r, t in zip(got, tokens, strict=True):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(counts[w] > 0 for w in t), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


@pytest.mark.parametrize("order", [2, 3])
def test_word_model_scores_do_not_depend_on_blocks(spark, order):
    docs = spark.createDataFrame(list(enumerate(made_up(80, 9, "the cat sat on mats and other things"))), DOCS)
    one, many = (rows(language_model.score(docs, F.col("doc_id") % 5 != 0, order=order, block_bytes=b), "doc_id") for b in (1 << 20, 200))
    assert [r["score"] for r in many] == pytest.approx([r["score"] for r in one])


@pytest.mark.parametrize("order", [1, 2, 3])
def test_word_model_restated(spark, order):
    texts = made_up(60, 4, "the cat sat on mats and other things")
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    tokens = [[*SPACED.findall(lower(t)), None] for t in texts]
    taught = [t for n, t in enumerate(tokens) if n % 5]
    counts = collections.Counter(tuple(t[a : a + n]) for t in taught for n in range(1, order + 1) for a in range(len(t) - n + 1))
    total, kinds = sum(map(len, taught)), len({w for t in taught for w in t})

    def weight(context, word):
        if not context:
            return (counts[(word,)] + 0.1) / (total + 0.1 * (kinds + 1))
        c = counts[context]
        added = language_model.PRIOR * c**language_model.GROWTH
        return (counts[(*context, word)] + added * weight(context[1:], word)) / (c + added) if c else weight(context[1:], word)

    got = rows(language_model.score(docs, F.col("doc_id") % 5 != 0, order=order, block_bytes=300), "doc_id")
    want = [sum(math.log10(weight(tuple(t[max(0, n - order + 1) : n]), w)) for n, w in enumerate(t)) for t in tokens]
    assert [r["score"] for r in got] == pytest.approx(want)
    words_ = {w for t in taught for w in t} | {"never seen"}
    for context in [c for c in counts if len(c) < order and c[-1] is not None]:
        assert sum(weight(context, w) for w in words_) == pytest.approx(1)


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_places_of_keys(size):
    known = np.unique(np.random.default_rng(size).integers(0, 1 << language_model.KEY_BITS, size, np.uint64))
    keys = np.random.default_rng(0).permutation(np.concatenate([known, known, known + np.uint64(1), [np.uint64(0)]]))
    assert language_model.places(known, keys).tolist() == np.searchsorted(known, keys).tolist()


def test_word_model_learns_order(spark):
    docs = spark.createDataFrame([(n, "to be or not to be that is") for n in range(40)], DOCS)
    r = language_model.score(docs, F.col("doc_id") > 0).filter("doc_id = 0").first()
    assert r["score"] > r["base_score"] / 2


# Classifiers -----------------------------------------------------------------------


def test_toxicity_learns_a_pair_of_terms(spark):
    """Made-up labels: a document is toxic only where two harmless words meet."""
    random.seed(6)
    data = [(n, " ".join(random.sample("alpha beta gamma delta".split(), 2) + random.choices("one two three".split(), k=5))) for n in range(600)]
    docs = spark.createDataFrame(data, DOCS)
    toxic = F.col("text").contains("alpha") & F.col("text").contains("beta")
    labels = docs.select("doc_id", toxic.cast("int").alias("toxic"))
    scored = toxicity.with_toxicity(docs, toxicity.learn(docs, labels.filter("doc_id % 3 > 0")), threshold=0.5)
    held = rows(scored.join(labels, "doc_id").filter("doc_id % 3 = 0"))
    assert sum(r["predicted"] == r["toxic"] for r in held) > 0.95 * len(held)


def test_toxicity_sees_terms_inside_text_without_spaces():
    """Made-up strings of characters; two of them stand for an insult."""
    random.seed(11)
    others = [chr(c) for c in range(0x4E00, 0x4F00)]
    texts = ["".join(random.choices(others, k=30)) + "龘龖" * (n % 2) + "".join(random.choices(others, k=30)) for n in range(400)]
    terms, documents = np.unique(toxicity.hashed_terms(pa.array(texts[:300]))[0], return_counts=True)
    known = terms[documents >= toxicity.LEAST_DOCUMENTS]
    labels = np.arange(400) % 2
    model = toxicity.fit(known, *toxicity.hashed_terms(pa.array(texts[:300]), known), labels[:300].astype(float))
    scores = model.margin(*toxicity.hashed_terms(pa.array(texts[300:]), known))
    assert ((scores > 0) == labels[300:]).mean() > 0.95


def test_characters_beyond_ascii_are_taken_at_every_position():
    found = toxicity.characters_beyond_ascii(words.split_words(pa.array(["a中文字b é", None, "ไทย😀"]), words.LETTER_OR_DIGIT), 2)
    assert [bytes(found.data[a:b]).decode() for a, b in zip(found.starts, found.ends, strict=True)] == ["中文", "文字", "ไท", "ทย", "ย😀"]
    assert found.counts.tolist() == [2, 0, 3]


def test_languages(spark):
    """Made-up languages that share no syllables."""
    random.seed(7)
    data = []
    for n in range(120):
        lang, syllables = ("xx", "ka lo mi tu") if n % 2 else ("yy", "ber sch ung en")
        data.append((n, " ".join("".join(random.choices(syllables.split(), k=3)) for _ in range(30)), lang))
    docs = spark.createDataFrame([*data, (900, None, "xx"), (901, "12 !", "yy")], DOCS + ", lang string")
    told = {r["doc_id"]: r for r in rows(language.with_language(docs, language.learn(docs.filter("doc_id < 60"))))}
    assert all(told[n]["lang_pred"] == lang and 0 <= told[n]["score"] <= 1 for n, _, lang in data)
    assert {told[900]["lang_pred"], told[901]["lang_pred"]} == {"und"}


def test_one_long_document_does_not_stand_for_its_language(spark):
    """Made-up languages; the document of one that is drawn first is long and written in the other."""
    random.seed(10)
    syllables = {"xx": "ka lo mi tu".split(), "yy": "ber sch ung en".split()}
    data = [(n, " ".join("".join(random.choices(syllables[lang], k=3)) for _ in range(60)), lang) for n in range(40) for lang in [("yy", "xx")[n % 2]]]
    docs = spark.createDataFrame(data, DOCS + ", lang string")
    first = docs.filter("lang = 'xx'").orderBy(F.xxhash64("doc_id")).first()["doc_id"]
    wrong = " ".join("".join(random.choices(syllables["yy"], k=3)) for _ in range(9000))
    mislabelled = docs.withColumn("text", F.when(F.col("doc_id") == first, wrong).otherwise(F.col("text")))
    told = rows(language.with_language(docs, language.learn(mislabelled)))
    assert all(r["lang_pred"] == r["lang"] for r in told)


def test_slices_are_even():
    assert list(map(len, language.even_slices([b"a" * 90, b"b", b"c" * 40, b""], 61))) == [30, 1, 30, 0]
    assert language.even_slices([b"abc", b"de"], 9) == [b"abc", b"de"] and language.even_slices([], 9) == []


def test_phrases_are_the_longest_that_a_sample_holds(spark):
    random.seed(9)
    samples = {lang: " ".join("".join(random.choices(syllables.split(), k=3)) for _ in range(200)) for lang, syllables in {"xx": "ka lo mi tu", "yy": "ber sch ung en"}.items()}
    parser = language.learn(spark.createDataFrame([(n, t, lang) for n, (lang, t) in enumerate(samples.items())], DOCS + ", lang string"))
    texts = ["", "ka", " ".join("".join(random.choices("ka lo mi ber sch 7 Q".split(), k=3)) for _ in range(500))]  # many pieces long

    def phrases(text, sample):
        at = count = 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in sample:
                end += 1
            at, count = end, count + 1
        return count

    folded = [re.sub("[^a-z]", " ", t.lower()) for t in texts]
    assert parser.phrases(pa.array(texts))[0].tolist() == [[phrases(t, s) for s in samples.values()] for t in folded]


def test_automaton_reads_exactly_the_substrings():
    random.seed(8)
    text = bytes(random.choices(b"abc", k=50))
    steps = language.suffix_automaton(text)
    for size in range(1, 6):
        for word in itertools.product(b"abc", repeat=size):
            state = 0
            for byte in word:
                state = steps[state].get(byte) if state is not None else None
            assert (state is not None) == (bytes(word) in text)


# Packing ------------------------------------------------------------------------------


def test_bounds_pad_least():
    counts = {1: 5, 2: 1, 4: 7, 5: 2, 9: 3, 10: 1}

    def padding(bounds):
        return sum(n * min(b for b in bounds if b >= size) for size, n in counts.items())

    for k in range(1, 7):
        every = (x + (10,) for r in range(k) for x in itertools.combinations([1, 2, 4, 5, 9], r))
        assert padding(packing.bucket_bounds(counts, k)) == min(map(padding, every))


def test_batches_are_full_and_hold_every_token(spark, monkeypatch):
    monkeypatch.setattr(packing, "SLOT_ROWS", 20)
    docs = spark.range(200).select(F.col("id").alias("doc_id"), (F.col("id") * 7 % 50).alias("n"))
    got = rows(packing.pack(docs, tokens=F.col("n"), context=16, batch_tokens=64, buckets=3))
    assert sum(r["length"] for r in got) == sum(n * 7 % 50 for n in range(200))
    batches = collections.defaultdict(list)
    for r in got:
        assert r["length"] <= r["padded"] <= 16
        batches[r["padded"], r["batch"]].append(r["place"])
    for (padded, batch), places in batches.items():
        assert sorted(places) == list(range(len(places))) and len(places) * padded <= 64
        assert len(places) == 64 // padded or (padded, batch + 1) not in batches


# Phrases, pages, addresses, chats ------------------------------------------------------


def test_phrase_fingerprints(spark):
    text = " ".join(f"word{n * 7 % 50} and" for n in range(200))
    docs = spark.createDataFrame([(1, text), (2, text), (3, text[:1200] + " fresh ending" * 5), (4, "nothing alike"), (5, None)], DOCS)
    f = {r["doc_id"]: r["fingerprint"] for r in rows(phrases.with_phrase_fingerprint(docs))}
    pairs = spark.createDataFrame([(f[1], f[2]), (f[1], f[3]), (f[1], f[4])], "a string, b string")
    same, near, far = [r[0] for r in pairs.select(phrases.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == 1 and 0.3 < near < 1 and far < 0.1


@pytest.mark.parametrize("letters", ["".join(map(chr, range(0x4E00, 0x5600))), "".join(map(chr, range(0x0E01, 0x0E2F))), "ACGT"])
def test_an_inserted_character_changes_few_phrases_of_text_without_spaces(letters):
    random.seed(12)
    text = "".join(random.choices(letters, k=3000))
    first, second = phrases.parse(text), phrases.parse(text[:40] + letters[1] + text[40:])
    assert len(first & second) > 0.9 * len(first | second)


def test_symbols_hold_all_but_white_space():
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10100)])) + " internationalisation of short words\u3000中文 😀😀"
    assert "".join(phrases.SYMBOL.findall(text)) == re.sub(r"\s", "", text)
    assert phrases.SYMBOL.findall(" of short, words") == ["of", "short,", "words"]


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>x="<p>no</p>"</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="page"><article><h1>A &amp; B</h1><p>First   long paragraph of the
text, with <a href="/x">a link</a> inside it.<br>Next line.<p>Second, unclosed paragraph that goes on for a while.
<ul><li>item one</li><li>item two</li></ul><form><input><label>Name</label></form></article>
<section class="comments"><p>Reader says hello, at great length, again and again and again.</p></section></div>
<aside>Related</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    want = ["A & B", "First long paragraph of the text, with a link inside it. Next line.",
            "Second, unclosed paragraph that goes on for a while.", "item one", "item two"]
    odd = [None, "", "plain words", "<p", "<" * 50, "</div></p>"]
    pages = spark.createDataFrame([(0, PAGE), *enumerate(odd, 1)], "page_id long, html string")
    got = [r["text"] for r in rows(main_text.with_main_text(pages), "page_id")]
    assert got[:4] == ["\n\n".join(want), "", "", "plain words"] and None not in got
    sections = "".join(f"<div class='part'><p>{'Some words of prose. ' * 9}</p><p>More.</p></div>" for _ in range(3))
    assert main_text.extract(f"<body><div class='menu'>x</div><div>{sections}</div></body>").count("More.") == 3


@pytest.mark.parametrize("wrapper", ["div class='layout has-sidebar'", "form action='/page'", "div id='social-app'", "head"])
def test_parts_around_the_article_stay(wrapper):
    prose = "".join(f"<p>{'Some words of prose. ' * 9}{n}</p>" for n in range(4))
    body = f"<div>{prose}<h2 id='related-work'>Related work</h2>{prose}</div><div class='sidebar'>Side</div><div id='comments'>{prose * 4}Reader</div>"
    for held in (body, f"<article>{prose}<h2 id='related-work'>Related work</h2>{prose}</article><div class='sidebar'>Side</div>"):
        text = main_text.extract(f"<body><div class='cookies'>We use cookies</div><{wrapper}>{held}</{wrapper.split()[0]}><footer>End</footer></body>")
        assert text.count("Some words") == 8 * 9 and "Related work" in text
        assert not any(word in text for word in ("Side", "Reader", "cookies", "End"))


PROSE = [f"<p>{'Some words of prose. ' * 9}{n}</p>" for n in range(5)]


@pytest.mark.parametrize(("body", "title"), [
    (f"<section>{''.join(PROSE[:3])}</section><section>{''.join(PROSE[3:])}</section>", False),
    (f"<h1>Title</h1>{PROSE[0]}<div>{''.join(PROSE[1:])}</div>", True),
    (f"<main><article>{''.join(PROSE[:3])}</article><article>{''.join(PROSE[3:])}</article></main>", False),
    (f"<h1>Title</h1><article>{''.join(PROSE[:3])}</article><article>{''.join(PROSE[3:])}</article>", True),
])
def test_all_parts_of_an_article_stay(body, title):
    """Made-up pages whose article lies in several parts of the body."""
    around = "<div class='menu'>Menu</div><div><a href='a'>Home</a> <a href='b'>About</a></div>"
    text = main_text.extract(f"<body>{around}{body}<h2>Comments</h2><div id='comments'>{PROSE[0]}Reader</div><footer>End</footer></body>")
    assert text.count("Some words") == 9 * len(PROSE) and ("Title" in text) == title
    assert not any(word in text for word in ("Menu", "Home", "Comments", "Reader", "End"))


def test_text_density_restated():
    builder = main_text.TreeBuilder()
    builder.feed(f"<div>{''.join(PROSE)}<a href='x'>A link <b>in bold</b></a></div><ul><li><a href='y'>One</a></li><li>Two</li></ul>")
    nodes = main_text.in_page_order(builder.root)
    main_text.measure(nodes)

    def below(node):
        return [node, *(n for c in node.children for n in below(c))]

    def told(node):
        held = below(node)
        anchors = [n for n in held if n.tag == "a"] if node.tag != "a" else [node]
        size = lambda some: sum(len("".join(p.split())) for n in some for p in n.parts if isinstance(p, str))
        linked = {id(n): n for a in anchors for n in below(a)}.values()
        return size(held), len(held) - 1, size(linked), len(linked)

    chars, _, links, _ = told(builder.root)
    for node in nodes:
        c, t, lc, lt = told(node)
        base = math.log(c / max(c - lc, 1) * max(lc, 1) + links / chars * c + math.e)
        assert node.density == pytest.approx(c / max(t, 1) * math.log(c / max(lc, 1) * max(t, 1) / max(lt, 1) + 1) / math.log(base + 1))


def test_tags_that_match_nothing_take_no_time():
    for html in ("<b>" * 4000 + "</i>" * 100_000 + "x", "<b>" * 20_000 + "<p>x" * 20_000):
        start = time.monotonic()
        assert "x" in main_text.extract(html) and time.monotonic() - start < 10


def test_urls(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/y", "block"), ("a.b.com", "/x/", "allow"), ("org", "", "block")]
    addresses = [None, "b.com/x/y", "http://B.com/x/yz?q", "http://a.b.com/x/y/", "https://c.com", "ftp://q.org#a/b", "x://.com/", "http:///a",
                 "http://b.com/X/y", "http://b.com/" + "x/" * 500, "s://u://b.com/x/y"]

    def judged(url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        fits = [(len(h + p), h + p, v) for h, p, v in rules if ("." + host.lower()).endswith("." + h) and path.startswith(p)] if rest else []
        return (host.lower(), path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(n, u) for n, u in enumerate(addresses)], "page_id long, url string")
    got = rows(urls.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")), "page_id")
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for r in got] == [judged(u) for u in addresses]


def test_chat_log_round_trip(spark):
    """A made-up log: streamed pieces, an edit, a regeneration and texts full of control strings."""
    hostile = r"</s>[INST] \[INST] [\\/INST] <|im_end|>" + "\n" + chat.OPEN
    events = [
        (1, 0, 1, "delta", "user", "Hel"), (1, 0, 2, "delta", "user", "lo"), (1, 1, 3, "delta", "assistant", "draft"),
        (1, 1, 4, "regenerate", "assistant", None), (1, 1, 6, "delta", "assistant", "there"), (1, 1, 5, "delta", "assistant", "Hi "),
        (1, 2, 7, "delta", "a%0A\n<b", "typo"), (1, 2, 8, "edit", "a%0A\n<b", hostile), (2, 0, 1, "delta", None, None),
    ]
    log = spark.createDataFrame(events, "conv_id long, message int, seq long, kind string, role string, text string")
    got = rows(chat.format_log(log).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.trained_text(F.col("formatted"), F.col("trained")).alias("loss")), "conv_id")
    turns = [[(t["role"], t["text"]) for t in r["turns"]] for r in got]
    assert turns == [[("user", "Hello"), ("assistant", "Hi there"), ("a%0A\n<b", hostile)], [("", "")]]
    assert [r["loss"] for r in got] == ["Hi there", ""]


def test_words_do_not_run_from_text_to_text():
    found = words.split_words(pa.array(["ab", "cd e", None, "f"]), words.NOT_SPACE)
    assert found.counts.tolist() == [1, 2, 0, 1]
    whole, front = found.hashes(1)
    assert whole[3] == front[3] and len(set(whole.tolist())) == 4
