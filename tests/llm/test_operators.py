"""The corpus operators on small tables, against brute force, round trips and held-out rows."""

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelscope.llm import queries
from reelscope.llm.fingerprints import fingerprint_documents, fingerprint_edits, passages, vector
from reelscope.llm.language import identify_languages, learn_languages, learnable
from reelscope.llm.mixing import measure, mix_amounts, mix_documents, split_quotas, water_fill
from reelscope.llm.neighbours import nearest_neighbours
from reelscope.llm.packing import pack_documents, pack_lengths
from reelscope.llm.passages import (
    COUNTER_BITS, SENT_BYTES, _sides, compact_windows, frequency_levels, repeated_passages, shingle_hashes, signatures,
)
from reelscope.llm.repeats import remove_repeats
from reelscope.llm.simhash import near_duplicates
from reelscope.llm.textbatch import mix
from reelscope.llm.tokens import PieceEncoder, count_tokens, default_tokenizer, id_bytes, read_definition
from reelscope.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, key long, size long, row string, document int"
LONG = " ".join(f"word{k % 97} and{k % 31}" for k in range(1500))
#: Nulls, empty and long texts, ties, and a row that occurs twice; the last columns only have awkward names.
ROWS = [
    (1, "Plain text here.", "en", "a", 1, 2, "x", 0), (2, None, None, None, None, None, None, None),
    (3, "", "en", "b", 1, 1, "", 1), (None, "No id.", "en", "a", 1, 1, "y", 2), (5, LONG, "de", "b", 3, 3, "z", 3),
    (6, LONG, "de", "b", 3, 3, "z", 3), (7, " \n\t ", "fr", None, 1, 1, "w", 4), (8, "12 %% 34", None, "c", 1, 1, "w", 4),
    (9, "Same row.", "en", "a", 1, 1, "v", 5), (9, "Same row.", "en", "a", 1, 1, "v", 5),
]


def lines(rng, count, words=("alpha", "beta", "gamma", "delta", "epsilon", "zeta", "eta", "theta")):
    return " ".join(f"{rng.choice(words)}{rng.randrange(400)}" for _ in range(count))


def languages(documents):
    return identify_languages(documents, learn_languages(learnable(documents)))


def toxicity(documents):
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    return score_toxicity(documents, learn_toxicity(documents, labels))


OPERATORS = {
    "edits": fingerprint_edits, "groups": near_duplicates, "amounts": mix_amounts, "passages": repeated_passages,
    "tokens": lambda d: count_tokens(d, default_tokenizer()), "languages": languages, "toxicity": toxicity,
    "repeats": remove_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_odd_row_and_none_for_an_empty_table(spark, name):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    got = OPERATORS[name](documents)
    number = F.col("document.doc_id") if name == "passages" else F.col("doc_id")
    assert Counter(r[0] for r in got.select(number).collect()) == Counter(r[0] for r in ROWS)
    assert OPERATORS[name](documents.limit(0)).count() == 0


def test_mix_and_packing_take_odd_rows_and_empty_tables(spark):
    documents = spark.createDataFrame(ROWS, SCHEMA)
    assert mix_documents(documents, shards=3).columns == documents.columns
    assert mix_documents(documents.limit(0), shards=3).count() == 0
    packed = pack_documents(documents, default_tokenizer(), capacity=64)
    assert {r.doc_id for r in packed.collect()} == {r[0] for r in ROWS}
    assert pack_documents(documents.limit(0), default_tokenizer()).count() == 0


def test_edited_text_and_fingerprints(spark):
    rng = random.Random(1)
    rows = [(k, ". ".join(lines(rng, 4) for _ in range(rng.randrange(9)))) for k in range(40)]
    got = {r.doc_id: r for r in fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    edited = []
    for k, text in rows:
        following = rows[k - 1][1]
        edited.append((k, text[:len(text) - len(text) // 2] + following[:len(text) // 2]))
        assert got[k].edited_sha256 == hashlib.sha256(edited[-1][1].encode()).hexdigest()
        assert 0 <= got[k].near_next <= 1
    alone = fingerprint_documents(spark.createDataFrame(edited, "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint for r in alone} == {k: r.edited_fingerprint for k, r in got.items()}


def test_fingerprints_add_up_in_any_order():
    parts = passages("One. Two. Three.\nFour.")
    assert (vector(parts) == vector(parts[::-1])).all()
    assert (vector(parts) - vector(parts[:1]) == vector(parts[1:])).all()


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(2)
    base = [lines(rng, 80) for _ in range(5)]
    rows = []
    for k in range(150):
        words = rng.choice(base).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(80)] = "new"
        rows.append((k, " ".join(words) if k % 10 else lines(rng, 30)))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in got}
    group = {k: k for k in prints}
    for _ in prints:  # the smallest id spreads along the links
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3) for a in prints}
        if new == group:
            break
        group = new
    assert {r.doc_id: r.component_id for r in got} == group
    assert len(set(group.values())) < len(set(prints.values()))


def test_targets_and_exact_quotas(spark):
    assert water_fill(np.array([10, 100, 100]), np.array([3., 1, 2]), 200, 2).tolist() == [20, 60, 120]
    quotas = np.array([500, 3, 77])
    dealt = split_quotas(quotas, 7, seed=5)
    assert (dealt.sum(0) == quotas).all() and np.ptp(dealt.sum(1)) <= 1
    rng = random.Random(3)
    rows = [(k, lines(rng, rng.randrange(1, 60)), f"s{k % 3}") for k in range(900)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    amounts = mix_amounts(documents).toPandas()
    of_source = amounts.groupby(amounts["doc_id"] % 3).agg({"taken": "sum", "target": "first"})
    assert (abs(of_source["taken"] - of_source["target"]) <= 2).all()
    assert (amounts["taken"] <= 2 * amounts["size"]).all()
    mixed = measure(mix_documents(documents)).agg(F.sum("size")).first()[0]
    assert mixed == amounts["taken"].sum()


def test_a_part_rounded_up_to_a_whole_pass_is_taken(spark):
    rows = [(k, "word", "a" if k < 11 else "b") for k in range(21)]
    amounts = mix_amounts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.target for r in amounts if r.doc_id >= 11} == {9.5}
    assert sum(r.taken for r in amounts if r.doc_id >= 11) == 10


def test_compact_windows_hold_the_smallest_of_every_stretch():
    rng = np.random.default_rng(4)
    order = rng.integers(1, 40, 90).astype(np.uint64)  # with many ties
    low, high = np.array([0, 40, 40]), np.array([36, 40, 86])
    nodes = compact_windows(order, low, high, 10).T
    for first, last in ((0, 36), (40, 86)):
        for a in range(first, last - 9):
            for b in range(a + 10, last + 1):
                centres = {p for p, begin, end in nodes if begin <= a <= p < b <= end}
                assert centres == {p for p in range(a, b) if order[p] == order[a:b].min()}


def test_signatures_are_those_of_all_stretches():
    rng = np.random.default_rng(5)
    run = rng.integers(1, 60, 120).astype(np.uint64)
    orders = [(run * np.uint64(k)) % np.uint64(61) for k in (7, 23)]
    got, place = signatures(run, orders, np.array([0, 70]), np.array([70, 120]), 8)
    want = set()
    for a in [*range(63), *range(70, 113)]:
        smallest = [run[a + np.argmin(order[a:a + 8])] for order in orders]
        want.add(int(mix(mix(smallest[:1]) + smallest[1])[0]))
    assert set(got.tolist()) == want and len(got) == len(place)


def test_shared_passages_stay_once(spark):
    rng = random.Random(5)
    exact, near = lines(rng, 55), lines(rng, 120).split()
    rows = []
    for k in range(40):
        near[60] = f"changed{k}"
        rows.append((k, " ".join([lines(rng, 70), (exact, " ".join(near), "", lines(rng, 30))[k % 4], lines(rng, 20)])))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(exact in r.kept for r in got) == 1
    assert sum(" ".join(near[:55]) in r.kept for r in got) == 1
    touched = {r.document.doc_id for r in got if r.passages} | {p.match_id for r in got for p in r.passages or []}
    assert touched == {k for k in range(40) if k % 4 < 2}


def test_passages_with_one_changed_word_are_all_found(spark):
    rng = random.Random(15)
    rows = []
    for k in range(150):
        passage = lines(rng, 50).split()
        for side in range(2):
            passage[25] = f"changed{side}"
            rows.append((2 * k + side, " ".join([lines(rng, 60), *passage, lines(rng, 60)])))
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("passages is not null").collect()
    assert sorted(r.document.doc_id // 2 for r in got) == list(range(150))
    assert all(r.passages[0].match_id // 2 == r.document.doc_id // 2 for r in got)


def test_every_variant_that_resembles_an_earlier_one_is_found(spark):
    rng = random.Random(17)
    rows = []
    for k in range(60):
        passage = lines(rng, 50).split()
        for place in (None, 12, 37):  # the two edited ones resemble only the plain one
            edited = [f"edit{place}" if at == place else word for at, word in enumerate(passage)]
            rows.append((len(rows), " ".join([lines(rng, 40), *edited, lines(rng, 40)])))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    turn = {r.doc_id: r.turn for r in documents.select("doc_id", F.xxhash64("doc_id", "text").alias("turn")).collect()}
    later = {max(plain, plain + edited, key=turn.get) for plain in range(0, len(rows), 3) for edited in (1, 2)}
    found = repeated_passages(documents).where("passages is not null").collect()
    assert {r.document.doc_id for r in found} == later


def test_frequent_shingles_are_counted_in_every_text(spark):
    """Shingles of a phrase in 8 texts lie 3 doublings above those in one, whichever texts hold it."""
    phrase = "one phrase that returns often"
    for first in range(3):
        rows = [(f"{phrase} {first} {k}",) for k in range(8)] + [(f"a text of its own {first}",), (None,)]
        levels = frequency_levels(spark.createDataFrame(rows, "text string"), 5)
        hashed = [shingle_hashes(pa.array([text]), 5)[0][0] for text in (phrase, f"text of its own {first}")]
        assert [levels[int(h) >> (64 - COUNTER_BITS)] for h in hashed] == [5, 0]  # the mean is just above 1


def test_passages_are_found_among_others_that_share_a_phrase(spark):
    rng = random.Random(16)
    phrase = lines(rng, 35)
    rows = []
    for k in range(60):
        passage = f"{lines(rng, 10)} {phrase} {lines(rng, 10)}"
        rows += [(2 * k + side, f"{lines(rng, 50)} {passage} {lines(rng, 50)}") for side in range(2)]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("passages is not null").collect()
    assert sorted(r.document.doc_id // 2 for r in got) == list(range(60))


def test_shingles_that_many_ask_of_one_document_are_sent_in_parts():
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("row", "low", "high", "other_low", "other_high")]))
    asked = pa.array([[(k, 0, 2000, 0, 2000) for k in range(3000)]], kind)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([" ".join(map(str, range(2004)))]), asked], ["doc_id", "text", "asked"])
    sent = list(_sides([batch], 5))
    assert [r for b in sent for r in b.column("row").to_pylist()] == list(range(3000))
    assert max(b.nbytes for b in sent) < 1.1 * SENT_BYTES


def test_piece_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    rng = random.Random(6)
    texts = ["".join(rng.choice(" \n\t a1.'é中\x1c\xa0²Ⅷs") for _ in range(rng.randrange(14))) for _ in range(2000)]
    texts += ["a <|endoftext|>  b", "don't 'stop'  it's", LONG]
    encoder = PieceEncoder(read_definition(default_tokenizer()), id_bytes, max_pieces=40_000)
    plain = Tokenizer.from_file(default_tokenizer())
    for text in texts:
        assert np.frombuffer(b"".join(encoder.of(text)), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_has_no_gaps_and_keeps_all_ids(spark):
    from tokenizers import Tokenizer
    rng = random.Random(7)
    rows = [(k, lines(rng, rng.randrange(0, 120))) for k in range(200)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), default_tokenizer(), capacity=128).collect()
    plain = Tokenizer.from_file(default_tokenizer())
    ids = {k: np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4") for k, text in rows}
    for r in packed:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        assert r.piece == 0 or r.length == 128
    ends = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    total = sum(map(len, ids.values()))
    assert sum(ends.values()) == total and max(ends.values()) <= 128 and len(ends) <= 1.05 * total / 128 + 1


def test_pack_lengths_fixes_exact_complements():
    counts = np.zeros(11, int)
    counts[[7, 3, 6, 4]] = 5
    assert pack_lengths(counts, 10)[1] == 10


def test_languages_and_toxicity_on_held_out_documents(spark, small_dir):
    found = queries.languages(spark, small_dir).join(queries.read(spark, small_dir, "documents").select("doc_id", "lang"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95
    larger = os.path.join(os.path.dirname(small_dir), "sf0.1")
    scored = queries.toxicity(spark, larger).join(queries.read(spark, larger, "labels"), "doc_id").where("held_out")
    counts = {(r.toxic, r.predicted): r["count"] for r in scored.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > counts[1, 0] and counts.get((0, 1), 0) < 0.02 * counts[0, 0]


def test_neighbours_find_most_of_the_nearest(spark):
    rng = np.random.default_rng(8)
    table = rng.normal(size=(12, 16))[rng.integers(0, 12, 3000)] + 0.6 * rng.normal(size=(3000, 16))
    rows = [(k, v.tolist()) for k, v in enumerate(table)]
    # made-up faults: each of these vectors must be left out
    rows += [(3000, None), (3050, [0.0] * 16), (3100, [float("nan")] * 16), (3150, [None] * 16), (3200, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0")).toPandas()
    unit = table / np.linalg.norm(table, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        near = unit @ unit[query]
        near[query] = -2
        own = got[got["query_id"] == query].sort_values("rank")
        assert np.allclose(own["score"], near[own["vec_id"]]) and own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(own["vec_id"]) & set(np.argsort(-near)[:5]))
    assert len(got) == 300 and hits >= 0.9 * 300
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_repeated_bytes_match_a_count_of_all_strings(spark):
    rng = random.Random(9)
    base = ["".join(rng.choice("ab é") for _ in range(400)) for _ in range(3)]
    rows = []
    for k in range(60):
        parts = []
        for _ in range(rng.randrange(4)):
            at = rng.randrange(300)
            parts += [rng.choice(base)[at:at + rng.randrange(300)], str(rng.random())]
        rows.append((k, "".join(parts)))
    count = Counter(t[i:i + 200] for _, text in rows for t in [text.encode()] for i in range(len(t) - 199))
    for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = rows[r.doc_id][1].encode()
        gone = {i + j for i in range(len(text) - 199) if count[text[i:i + 200]] > 1 for j in range(200)}
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_a_lonely_vector_still_gets_its_neighbours(spark):
    """All but one of the vectors lie close together; the last is the opposite of them."""
    rng = np.random.default_rng(5)
    rows = [(k, (rng.normal(0, 0.1, 8) + 1).tolist()) for k in range(1999)] + [(1999, [-1.0] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for one in (0, 1999):
        got = nearest_neighbours(vectors, vectors.where(F.col("vec_id") == one)).orderBy("rank").collect()
        unit = np.array([v for _, v in rows]) / np.linalg.norm([v for _, v in rows], axis=1, keepdims=True)
        near = unit @ unit[one]
        near[one] = -9
        if one:
            assert [r.vec_id for r in got] == np.argsort(-near, kind="stable")[:5].tolist()
        assert len(got) == 5
    few = vectors.where("vec_id < 3")
    assert nearest_neighbours(few, few).groupBy("query_id").count().where("count <> 2").isEmpty()


def test_a_source_of_one_large_document_gives_it_if_that_is_nearer(spark):
    rows = [(1, "word " * 800, "a"), *((k, "word " * 50, "b") for k in range(2, 20))]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for share, copies in ((700, 1), (300, 0)):
        got = mix_amounts(documents, weights=(share, 1700 - share), share=1.0).where("doc_id = 1").first()
        assert round(got.target) == share and (got.taken, len(got.shards)) == (800 * copies, copies)
