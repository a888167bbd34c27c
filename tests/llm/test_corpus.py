"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plantwatch.llm import fingerprints, license_scan, mixing, near_dedup, packing, quality, suffix_dedup
from plantwatch.llm import texts, top_k, toxicity, window_dedup
from plantwatch.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, n_words string, chunk string, label string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def make_rows():
    """Made-up documents: random words, copies, near copies, shared passages, and odd rows."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6)))
    passage = " ".join(word() for _ in range(60))
    out = []
    for i in range(60):
        words = [word() for _ in range(pick.randint(1, 160))]
        if i % 5 == 0:
            words[len(words) // 2 : 0] = [passage]
        out.append(" ".join(words))
    out += out[:8] + [out[3]] * 5
    for text in out[10:20]:
        words = text.split()
        words[len(words) // 2] = "changed"
        out.append("\n".join(words))
    out += [None, "", " \n\t", "one", "One", "A b", "x " * 700, "long" * 2000, "cc by all rights reserved CC-BY"]
    return [(i * 3, t, None if i % 7 == 0 else f"s{i % 4}", "clash", "clash", "clash") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_windows(docs, rows, empty):
    words = {r[0]: WORD.findall(r[1] or "") for r in rows}
    first = {}
    for i, w in sorted(words.items()):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        expected[i] = (" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone))
    found = window_dedup.remove_repeated_windows(docs, chunk_bytes=4000)
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in found.collect()} == expected
    assert window_dedup.remove_repeated_windows(empty).count() == 0
    tidy = {r.doc_id: r.text for r in window_dedup.remove_repeated_windows(docs, tidy=False, keep=("label",)).collect()}
    assert all(tidy[r[0]] == (r[1] or "") for r in rows if expected[r[0]][2] == 0)


def alternating_word(size, first, second):
    """A word of two letters in Thue-Morse order: swapping them keeps every polynomial hash modulo 2**64."""
    return "".join((first, second)[bin(k).count("1") % 2] for k in range(size))


def test_words_that_polynomial_hashes_confuse(spark):
    texts = [" ".join([alternating_word(2048, *letters)] * 13) for letters in ("ab", "ba")]
    texts += [alternating_word(2048, *letters) for letters in ("ab", "ba")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n_removed for r in window_dedup.remove_repeated_windows(docs).collect()] == [0] * 4
    assert all(r.kept for r in near_dedup.near_duplicates(docs, 2).collect())


def test_repeated_strings(docs, rows, empty):
    raw = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[k : k + 200] for t in raw.values() for k in range(len(t) - 199))
    expected = {}
    for i, t in raw.items():
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - 199):
            if seen[t[k : k + 200]] > 1:
                gone[k : k + 200] = True
        runs = int((gone[1:] < gone[:-1]).sum())
        expected[i] = (bytes(x for x, g in zip(t, gone) if not g), len(t), int(gone.sum()), runs)
    found = suffix_dedup.remove_repeated_strings(docs, chunk_bytes=4000).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in found} == expected
    assert suffix_dedup.remove_repeated_strings(empty).count() == 0


def test_every_offset_difference_is_covered():
    cover, period = suffix_dedup.COVER, suffix_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates(docs, rows, empty, width):
    sets = {}
    for i, t, *_ in rows:
        w = [x.lower() for x in WORD.findall(t or "")]
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = near_dedup.near_duplicates(docs, width).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_large_neighbourhoods_are_cut_into_blocks(docs, monkeypatch):
    whole = sorted(map(tuple, near_dedup.near_duplicates(docs, 2).collect()))
    monkeypatch.setattr(near_dedup, "_BLOCK", 100)
    assert sorted(map(tuple, near_dedup.near_duplicates(docs, 2).collect())) == whole


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (95, 100), (None, 3)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(edges, "node long, other long")).collect()))
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}


def test_licenses(docs, rows, empty):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs).collect()}
    assert len(found) == len(rows)
    r = found[rows[-1][0]]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.score) == (7, 3, 0, 5, "cc-by,reserved", 1.0)
    null = found[next(i for i, t, *_ in rows if t is None)]
    assert (null.n_words, null.n_base, null.first_word, null.labels, null.score) == (0, 0, None, "", 0.0)
    assert license_scan.scan_licenses(empty).count() == 0


def test_a_changed_notice_is_found_across_diagonals(spark):
    text = ("x y permission is hereby granted free of all charge to any person obtaining a copy of this software z "
            "all rights are reserved")
    r = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.labels, r.base_labels, r.n_base) == ("mit", "", 0) and 0.8 <= r.score < 1


def test_a_long_license_with_changed_words_is_found(spark):
    words = [f"term{i}" for i in range(300)]
    notices, text = {" ".join(words): "long"}, list(words)
    for i in range(15, 300, 30):
        text[i] = "changed"
    rows = [(1, "see " + " ".join(text)), (2, " ".join(words[:200])), (3, None)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices=notices)
    assert {r.doc_id: r.labels for r in found.collect()} == {1: "long", 2: "", 3: ""}


def test_phrases_equal_brute_force(docs, rows):
    found = {r.doc_id: r for r in license_scan.scan_licenses(docs, phrases={"a b": "x", "one two one": "y"}).collect()}
    for i, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [k for k in range(len(words)) for phrase in (["a", "b"], ["one", "two", "one"])
                  if words[k : k + len(phrase)] == phrase]
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(places), min(places, default=None), max(places, default=None))


def test_mix(docs, rows, empty):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.with_taken(sizes, mixing.mixing_plan(sizes)).collect()
    weights = dict(zip(["s0", "s1", "s2", "s3", None], [3, 1, 2, 3, 1]))
    size = defaultdict(int)
    for r in found:
        size[r.source] += r.size
    target, open_, left = {}, set(size), 1.5 * sum(size.values())
    while open_:  # cap and share again until no source is above its cap
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] >= 2 * size[s]}
        for s in full or open_:
            target[s] = 2 * size[s] if full else level * weights[s]
        left -= sum(target[s] for s in full)
        open_ = open_ - full if full else set()
    for s in size:
        assert {round(r.target, 6) for r in found if r.source == s} == {round(target[s], 6)}
        assert abs(sum(r.taken for r in found if r.source == s) - target[s]) <= 1
    assert all(r.taken <= 2 * r.size for r in found)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r.taken for r in found)
    assert mixing.mix_documents(empty).count() == 0


def test_packing_round_trip(spark, docs, rows, empty):
    import os

    from tokenizers import Tokenizer

    odd = [(9001, "a <|ENDOFTEXT|> b"), (9002, "x<|endoftext|>Y <|"), (9003, "<|startoftext|>")]
    rows = rows + [(i, text, None, "", "", "") for i, text in odd]
    docs = docs.union(spark.createDataFrame(rows[-3:], SCHEMA))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, filled = packing.pack_corpus(docs).collect(), defaultdict(list)
    pieces = {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in found}
    expected = {}
    for i, t, *_ in rows:
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        for k in range(0, len(ids), 4096):
            part = ids[k : k + 4096]
            expected[i, k // 4096] = (k, len(part), zlib.crc32(part.tobytes()))
    assert pieces == expected
    for r in found:
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack_corpus(empty).count() == 0
    lengths = spark.createDataFrame([(1, 0, 5), (2, 0, 9)], "doc_id long, piece int, length long")
    assert [packing.pack(lengths, 2).count() for _ in range(2)] == [2, 2]  # the pieces stay as they were


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_meets_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 300)
    capacity = np.array([100.0, 3.0, 6000.0])
    lengths = lengths[lengths**2 <= 6000]
    bins = packing.best_fit(lengths, capacity, np.array([1.0, 0.5, 0.5]), rule)
    used = np.stack([np.bincount(bins, x) for x in (lengths, np.ones(len(lengths)), lengths**2)], 1)
    assert (used <= capacity).all()


@pytest.mark.parametrize("rule, expected", [("norm", [[4, 6], [5]]), ("dot", [[4, 5], [6]])])
def test_packing_follows_the_chosen_rule(spark, rule, expected):
    pieces = spark.createDataFrame([(i, 0, n) for i, n in enumerate((6, 5, 4))], "doc_id long, piece int, length long")
    filled = defaultdict(list)
    for r in packing.pack(pieces, 3, tokens=10, documents=10, attention_cost=100, rule=rule).collect():
        filled[r.sequence_id].append(r.length)
    assert sorted(map(sorted, filled.values())) == expected


def test_top_k(spark):
    random_ = np.random.default_rng(2)
    vectors = [(i, [float(x) for x in v]) for i, v in enumerate(random_.normal(size=(300, 12)).round(1))]
    vectors += [(300, vectors[5][1]), (301, None), (302, [1.0, None]), (303, [float("nan")]), (304, [1.0])]
    found = top_k.integer_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"))
    terms = {r.vec_id: np.array(list(r.terms) + [0] * (12 - len(r.terms))) for r in found.collect()}
    assert set(terms) == set(range(301)) | {304}
    expected = []
    for q in range(0, 301, 50):
        best = sorted((-int(terms[q] @ x), i) for i, x in terms.items() if i != q)[:10]
        expected += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    got = top_k.top_k(found.filter("vec_id % 50 = 0 and vec_id <= 300"), found).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_fingerprints(docs, rows, empty):
    found = {r.doc_id: r for r in fingerprints.edit_resistance(docs, cell_bytes=3000).collect()}
    order = sorted(rows, reverse=True)
    for k, (i, text, *_) in enumerate(order):
        text, following = text or "", order[(k + 1) % len(order)][1] or ""
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (found[i].fingerprint == found[i].edited_fingerprint) or text != edited
    alone = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint_column(docs).collect()}
    assert alone == {i: r.fingerprint for i, r in found.items()}
    assert fingerprints.edit_resistance(empty).count() == 0


def test_an_insertion_changes_few_chunks():
    text = " ".join(f"word{i * i}" for i in range(2000))
    a, b = (fingerprints.Fingerprints(pa.array([t])) for t in (text, "new start " + text))
    assert a.contained_in(b)[0] > 0.95


def labelled_corpus(spark):
    """Made-up texts: 'vile' words mark toxic ones, symbols after every word poor ones."""
    pick, rows, labels = random.Random(9), [], []
    for i in range(600):
        words = [pick.choice(["sun", "rain", "tree", "stone", "river", "cloud", "field"]) for _ in range(40)]
        toxic, good = i % 4 == 0, i % 3 > 0
        if toxic:
            words[pick.randrange(40)] = pick.choice(["vileness", "vilely", "vilest"])
        text = (" " if good else "%%% ").join(words)
        rows.append((i, text.replace("stone ", "stone. ")))
        labels.append((i, int(good), int(toxic)))
    rows += [(1000, None), (1001, ""), (1002, "\n" * 50), (1003, "sun " * 30000)]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(
        labels + [(1000, None, None), (9999, 1, 1)], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("score, column", [(toxicity.toxicity_scores, "toxic"), (quality.quality_scores, "quality")])
def test_classifiers_on_held_out_rows(spark, score, column):
    docs, labels = labelled_corpus(spark)
    held_out = F.col("doc_id") % 5 == 0
    found = {r.doc_id: r for r in score(docs, labels, held_out).collect()}
    assert len(found) == 604 and all(0 <= r.score <= 1 for r in found.values())
    tested = [r for r in labels.filter(held_out & (F.col("doc_id") < 600)).collect()]
    assert sum(found[r.doc_id].predicted == r[column] for r in tested) >= 0.95 * len(tested)
    assert score(docs, labels.limit(0), held_out).count() == 604
    assert score(docs.limit(0), labels, held_out).count() == 0


def test_the_offending_sentence_is_located(spark):
    docs, labels = labelled_corpus(spark)
    found = toxicity.toxicity_scores(docs, labels, F.lit(False)).join(docs, "doc_id").filter("doc_id % 4 = 0 and doc_id < 600")
    hits = [b"vile" in r.text.encode()[r.worst_start : r.worst_start + r.worst_bytes] for r in found.collect()]
    assert sum(hits) >= 0.95 * len(hits)


def test_learning_stays_within_its_bytes_and_copes_with_clashing_columns(spark):
    docs, labels = labelled_corpus(spark)
    examples = docs.join(labels, "doc_id").select("doc_id", "text", F.col("toxic").cast("double").alias("label"))
    size = lambda df: df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    assert 40_000 < size(toxicity._within(examples, 60_000)) <= 60_000 < size(examples)
    assert toxicity._within(examples, 1 << 28).count() == examples.count()
    odd = docs.withColumns({"score": F.lit("x"), "label": F.lit("y"), "toxic": F.lit("z"), "quality": F.lit("q")})
    for score in (toxicity.toxicity_scores, quality.quality_scores):
        twice = score(odd.union(odd), labels, F.lit(False)).groupBy("doc_id").agg(F.count("*"), F.count_distinct(F.round("score", 9)))
        assert {tuple(r)[1:] for r in twice.collect()} == {(2, 1)}


def test_words_end_with_their_text():
    data, offsets = texts.utf8(pa.array(["a b", None, "", "c", " d "]))
    starts, ends, first = texts.words(data, offsets)
    assert [bytes(data[a:b]) for a, b in zip(starts, ends)] == [b"a", b"b", b"c", b"d"]
    assert first.tolist() == [0, 2, 2, 2, 3, 4]
