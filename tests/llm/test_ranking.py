"""Search, resampling and quality scores against brute force and held-out rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelscope.llm.quality import learn_quality, score_quality
from reelscope.llm.resampling import key_at, ranked, resample
from reelscope.llm.search import search
from reelscope.llm.terms import terms
from reelscope.llm.training import sample_limit
from tests.llm.test_operators import ROWS, SCHEMA

TERM = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")


def split(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), word) for word in TERM.findall(text or "")]


def made_up_texts(count, seed=3):
    """Invented texts with common and rare words, copies, accents, and some without any word."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(150)] + ["Été", "ÀB", "naïve", "漢字"]
    texts = [" ".join(words[int(len(words) * rng.random() ** 3)] for _ in range(rng.choice((3, 30, 90))))
             for _ in range(count)]
    return [*texts, *texts[:count // 3], None, "", "?! ", *[texts[0]] * 40]


def test_terms_of_a_long_text_come_in_parts():
    text = "Über-Haus 12\n" * 500 + "x" * 300
    parts = list(terms(text.encode(), part=100))
    assert len(parts) > 10
    assert [t.decode() for part in parts for t in part] == split(text)


def searched(texts, items, k):
    held = {d: Counter(split(t)) for d, t in texts}
    n = sum(1 for c in held.values() if c)
    length = sum(c.total() for c in held.values())
    df = Counter(t for c in held.values() for t in c)
    found = []
    for item in sorted({i for i, _ in items}):
        wanted = {t for i, text in items if i == item for t in split(text)}
        scores = []
        for d, c in held.items():
            m = 50 + 50 * c.total() * n // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if c[t]), d))
        found += [(item, place + 1, d, -s) for place, (s, d) in enumerate(sorted(scores)[:k]) if s]
    return found


@pytest.mark.parametrize("terms_at_once", [1_000_000, 40])
def test_search_ranks_like_a_scan_of_all_documents(spark, terms_at_once):
    texts = list(enumerate(made_up_texts(300)))
    random.Random(1).shuffle(texts)
    # The second item has more terms than one 64-bit mask holds; the last two share an id.
    items = [(1, "w1 W5 naïve w5"), (2, " ".join(f"w{k}" for k in range(0, 150, 2))), (3, None), (4, "absent"),
             (5, "w149"), (5, "Été w3")]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = search(documents, spark.createDataFrame(items, "item_id int, text string"), k=20, terms_at_once=terms_at_once)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == searched(texts, items, 20)


def test_search_takes_odd_rows_and_empty_tables(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    items = spark.createDataFrame([(None, "same row"), ("a", "id word5")], "item_id string, text string")
    got = {(r.item_id, r["rank"]): r.doc_id for r in search(documents, items).collect()}
    assert got == {(None, 1): 9, (None, 2): 9, ("a", 1): 5, ("a", 2): 6, ("a", 3): None}
    assert not search(documents.limit(0), items).collect() and not search(documents, items.limit(0)).collect()


def resampled(texts, target, share, least, longest, buckets, seed):
    def features(text):
        words = split(text)
        return [zlib.crc32(" ".join(words[k:k + size]).encode()) % buckets
                for size in range(1, longest + 1) for k in range(len(words) - size + 1)]
    s = Counter(b for _, t in texts for b in features(t))
    t = Counter(b for text in target for b in features(text))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
            for b in range(buckets)]
    rows = {}
    for d, text in texts:
        h = int(hashlib.sha256(f"{seed}:{d}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in features(text))
        rows[d] = (len(features(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    able = sorted((-rows[d][2], d) for d, text in texts if len(split(text)) >= least)
    ranks = {d: k + 1 for k, (_, d) in enumerate(able[:math.floor(share * len(able))])}
    return sorted((d, *row, ranks.get(d)) for d, row in rows.items())


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_draws_the_same_documents_as_a_full_sort(spark, longest):
    texts, target = list(enumerate(made_up_texts(200))), ["w1 w2 naïve", None, "w77 w3 w3"]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), share=0.25, least_words=10,
                   longest=longest, buckets=64, seed=5)
    assert sorted(map(tuple, got.collect())) == resampled(texts, target, 0.25, 10, longest, 64, 5)


def test_resampling_takes_odd_rows_and_empty_tables(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    got = resample(documents, documents.limit(0), share=1, least_words=2, carry=True).collect()
    assert len(got) == len(ROWS) and all(r.document.key == 1 for r in got if r.doc_id == 9)
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 7))  # of 7 with two words, one has no id
    assert all(r.score is None and r["rank"] is None for r in got if r.doc_id is None)
    assert not resample(documents.limit(0), documents).collect()


def test_the_key_at_any_place_is_found_in_rounds(spark):
    rng = random.Random(2)
    rows = [(rng.choice((5, 5, 5, rng.randrange(-50, 50))), rng.randrange(40), row) for row in range(500)]
    keys = spark.createDataFrame(rows, "score long, id long, row long").repartition(7).cache()
    order = sorted(rows, key=lambda r: (-r[0], *r[1:]))
    for place in (1, 77, 250, 500):
        assert tuple(key_at(keys, place, few=3)) == order[place - 1]
    assert [r["rank"] for r in sorted(ranked(keys).collect(), key=lambda r: (-r.score, r.id, r.row))] == list(range(1, 501))


def test_quality_of_unseen_texts(spark):
    """Good texts vary their words; bad ones repeat themselves or are full of symbols (invented for this test)."""
    rng = random.Random(4)

    def text(good):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(20, 200))]
        if not good:
            words = [f"{w}$$%" for w in words] if rng.random() < 0.5 else words[:4] * (len(words) // 4)
        return " ".join(words)

    rows = [(k, text(k % 3 > 0), k % 3 > 0, 5.0 if k % 7 else None) for k in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, good boolean, views double")
    labels = documents.where("doc_id < 1000").select("doc_id", F.col("good").cast("int").alias("quality"))
    model = learn_quality(documents, labels, metadata=("views",))
    scores = {r.doc_id: r for r in score_quality(documents, model, metadata=("views",), threshold=0.5).collect()}
    assert np.mean([scores[k].predicted == good for k, _, good, _ in rows[1000:]]) > 0.95


def test_quality_takes_odd_rows_and_no_labels(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    model = learn_quality(documents, labels, metadata=("source", "size"))
    got = score_quality(documents, model, metadata=("source", "size")).collect()
    assert len(got) == len(ROWS) and {r.score for r in got} == {0.5}
    known = learn_quality(documents, documents.select("doc_id", F.lit(1).alias("quality")), metadata=("source",))
    assert all(0 <= r.score <= 1 for r in score_quality(documents, known, metadata=("source",)).collect())
    assert not score_quality(documents.limit(0), model, metadata=("source", "size")).collect()


def test_samples_keep_their_size_at_any_number_of_rows():
    for rows in (10 ** 6, 10 ** 11, 10 ** 14):
        expected = (sample_limit(20_000, rows) + 2 ** 63) / 2 ** 64 * rows
        assert abs(expected - 20_000) < 1
