"""Corpus operators on small made-up tables, compared with plain Python over the same rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from quietline.llm.bpe import RANKS, ByteBpe, decode_tokens, encode_text, load_bpe, read_ranks, round_trip, token_starts
from quietline.llm.chat_format import format_conversations, read_windows
from quietline.llm.exact_dedup import exact_duplicates
from quietline.llm.fingerprints import compare_fingerprints, compare_versions
from quietline.llm.licenses import find_licenses
from quietline.llm.mixing import mix_sources
from quietline.llm.ngram_join import _candidates, jaccard_components, marked_documents, set_parts
from quietline.llm.private_data import fit_private_data, pattern_spans, private_spans
from quietline.llm.quality import FILTERS, WIDTH, fit_quality, quality_score
from quietline.llm.toxicity import fit_toxicity, toxicity_score

#: How the rank file's texts are split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG = " ".join(f"word{i}" for i in range(30_000))
BASE = " ".join(f"term{i}" for i in range(60))
# Made-up rows: copies, near copies, a repeated row, null and empty texts, a null source, one very long text.
ROWS = [
    (1, BASE, "a"), (2, BASE, "a"), (3, BASE + " more", "a"), (4, BASE.replace("term30 ", "other "), "b"),
    (5, None, "b"), (6, "", None), (7, "two words", "b"), (8, "Two\twords", "a"), (9, LONG, "a"), (10, LONG + " end", "b"),
    (11, " \n ", "a"), (12, "café 中文 🙂 naïve", "b"), (12, "café 中文 🙂 naïve", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("n", F.lit("clash"))


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_near_copies_equal_brute_force(docs, nothing):
    sets = {}
    for i, text, _ in ROWS:
        words = [w.lower() for w in _words(text)]
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = jaccard_components(docs).collect()
    assert len(found) == len(ROWS)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert jaccard_components(nothing).count() == 0


def test_a_crowd_of_near_copies_is_one_group(spark):
    crowd = spark.range(1500).select(F.col("id").alias("doc_id"), F.concat(F.lit(BASE + " "), F.col("id").cast("string")).alias("text"))
    found = jaccard_components(crowd)
    assert found.select("component_id").distinct().collect()[0][0] == 0
    assert found.where("component_id <> 0").count() == 0


def test_texts_without_near_copies_are_left_out_before_the_join(spark):
    docs = spark.range(-5000, 5000).withColumn("text", F.lit("some words"))
    members = docs.where("id % 100 = 0").select("id")
    kept = marked_documents(docs, members)
    assert kept.join(members, "id").count() == 100
    assert kept.count() < 200


def test_a_large_family_equals_brute_force(spark):
    """Made-up copies at growing distances from one text, more than one block holds: links, chains of links, and rows of their own."""
    rng = random.Random(2)
    base = [f"term{i}" for i in range(120)]
    rows = []
    for i in range(700):
        text = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 5, 9, 14])):
            text[rng.randrange(len(text))] = f"new{rng.randrange(400)}"
        rows.append((i, " ".join(text)))
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sets = {i: {tuple(t.split()[k : k + 4]) for k in range(117)} for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and root(a) != root(b):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: root(i) for i in sets}


def test_exact_copies(docs, nothing):
    found = exact_duplicates(docs).collect()
    by_id = {r["doc_id"]: r for r in found}
    assert (by_id[1]["keep_id"], by_id[1]["group_size"], by_id[1]["kept"], by_id[2]["kept"]) == (2, 2, False, True)
    assert by_id[5]["keep_id"] == 6 and by_id[5]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    assert sorted(r["kept"] for r in found if r["doc_id"] == 12) == [False, True]
    assert exact_duplicates(docs, keep="smallest").where("doc_id = 1").first()["kept"]
    assert exact_duplicates(nothing).count() == 0


def test_mix_comes_near_its_targets(spark, nothing):
    # Made-up corpus: one source holds a third of all rows, one is too small for its share, one has no words.
    rows = [(i, " ".join(["w"] * (1 + i % 40)), "abcc"[i % 4] if i % 3 else "hot") for i in range(6000)] + [(7000, "w w", "A"), (7001, None, None)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    total = sum(len(_words(r[1])) for r in rows)
    sources = mixed.groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")).collect()
    assert abs(sum(r["target"] for r in sources) - total) < 1e-6 * total
    for r in sources:
        assert r["target"] <= 3 * r["size"] + 1e-6 and abs(r["taken"] - r["target"]) <= 40
    assert mixed.where("taken > 3 * size").count() == 0
    assert sorted(map(tuple, mixed.collect()), key=repr) == sorted(map(tuple, mixed.collect()), key=repr)
    assert mix_sources(nothing).count() == 0


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


@pytest.fixture(scope="module")
def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_pieces_are_split_as_by_the_pattern(ranks, plain):
    # Made-up texts of the signs at which pieces begin and end, and every character between letters.
    draw = random.Random(1)
    signs = ["'", "s", "t", "re", "ll", "d", " ", "\n", "\x1c", "\x85", "a", "é", "中", "7", "²", "!", "-", "🙂", "'ve"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(12))) for _ in range(20_000)]
    texts += [f"a {chr(c)} b{chr(c)}" for c in range(0x3100)] + ["x" * 5000, "", " " * 300 + "'s"]
    found = ByteBpe(ranks).encode(pa.array([*texts, None])).to_pylist()
    assert found == [*map(plain.encode_ordinary, texts), []]


def test_tokens_equal_the_rank_file_and_decode_to_the_text(spark, docs, plain):
    bpe = load_bpe(spark)
    coded = docs.select("text", encode_text("text", bpe).alias("ids"))
    for r in coded.select("text", "ids", decode_tokens("ids", bpe).alias("back"), token_starts("text", "ids", bpe).alias("at")).collect():
        text = r["text"] or ""
        assert r["ids"] == plain.encode_ordinary(text) and bytes(r["back"]) == text.encode()
        assert r["at"] == plain.decode_with_offsets(r["ids"])[1]
    both = docs.select("text", round_trip("text", bpe).alias("both")).collect()
    assert [bytes(r["both"]["decoded"]).decode() for r in both] == [r["text"] or "" for r in both]


def test_fingerprints(docs, nothing):
    pair = docs.withColumn("edited", F.concat("text", F.lit("\none more paragraph of the text")))
    found = {r["doc_id"]: r["found"] for r in pair.select("doc_id", compare_versions("text", "edited", "text").alias("found")).collect()}
    assert found[1]["fingerprints"] == found[2]["fingerprints"][:1] + found[1]["fingerprints"][1:]
    assert all(f["likeness"][1] == 1.0 and f["changed"][1] == 0 for f in found.values())
    assert 0.5 < found[1]["likeness"][0] < 1 and found[9]["likeness"][0] > 0.8
    assert nothing.select(compare_versions("text", "text")).count() == 0


def test_likeness_of_long_texts(spark):
    # Made-up texts: scattered edits, few distinct words and one repeated line, the last two with a new last quarter.
    draw = random.Random(5)
    words = LONG.split()[:20_000]
    scattered = [("edited" if k % 400 == 7 else w) for k, w in enumerate(words)]
    few, line = draw.choices("abcdefgh", k=20_000), "the same line again and again".split() * 3334
    pairs = [(words, scattered), (few, few[:15_000] + words[:5_000]), (line, line[:15_000] + words[:5_000])]
    rows = spark.createDataFrame([(k, " ".join(a), " ".join(b)) for k, (a, b) in enumerate(pairs)], "k int, old string, new string")
    like = [r["like"] for r in rows.select("k", compare_versions("old", "new")["likeness"][0].alias("like")).orderBy("k").collect()]
    assert like[0] > 0.95 and 0.5 < like[1] < 0.7 and 0.5 < like[2] < 0.7


def test_stored_fingerprints_are_subtracted(spark):
    # Made-up versions: one changed word in a long text, the same text, another text, no text.
    pairs = [(LONG, LONG.replace("word777 ", "other ")), (BASE, BASE), (LONG, BASE), (None, "")]
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, old string, new string")
    rows = rows.select("k", compare_versions("old", "new").alias("texts")).withColumn("prints", F.col("texts.fingerprints"))
    stored = compare_fingerprints(F.col("prints")[0], F.col("prints")[1]).alias("stored")
    found = rows.select("k", "texts", stored).orderBy("k").collect()
    for k in (0, 1, 3):
        assert tuple(found[k]["stored"]) == (found[k]["texts"]["likeness"][0], found[k]["texts"]["changed"][0])
    assert found[0]["stored"]["changed"] > 0 and found[2]["stored"] is None


def test_conversations_read_back(spark):
    # Made-up chat turns with control strings, escapes, a missing text and a turn larger than a window.
    turns = [(1, 0, "system", "be kind <|end|>"), (1, 1, "user", "[INST] &lt; </s>"), (1, 2, "assistant", None)]
    turns += [(1, 3 + k, ("user", "assistant")[k % 2], f"turn {k} " * 60) for k in range(40)] + [(1, 50, "assistant", "x" * 9000), (2, 0, "a|b", "hi")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = read_windows(format_conversations(rows)).orderBy("conv_id", "window").collect()
    for conv in (1, 2):
        mine = [r for r in windows if r["conv_id"] == conv]
        assert [t for r in mine for t in r["said"]] == [f"{role}\n{text or ''}" for c, _, role, text in turns if c == conv]
        assert [t for r in mine for t in r["learnt"]] == [text or "" for c, _, role, text in turns if c == conv and role == "assistant"]
    later = [r for r in windows if r["conv_id"] == 1][1:]
    assert later and all(r["formatted"].startswith("<|system|>\nbe kind") and r["repeated"] >= 1 for r in later)
    assert format_conversations(rows.where("false")).count() == 0


def test_windows_keep_to_the_budget(spark):
    # Made-up chat turns of all sizes, some larger than a window; every second conversation has a system turn.
    draw = random.Random(2)
    turns = [(c, k, "system" if k == 0 and c % 2 else ("user", "assistant")[k % 2], "x" * draw.choice((40, 900, 2500, 3700, 5000))) for c in range(12) for k in range(300)]
    windows = format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert sum(r["formatted"].count("<|end|>") - r["repeated"] for r in windows) == len(turns)
    for r in windows:
        sizes = [-(-len(t.split("|>\n", 1)[1]) // 4) + 4 for t in r["formatted"].split("<|end|>\n")[:-1]]
        assert sum(sizes) <= 1024 or (sizes[-1] > 1024 and len(sizes) - r["repeated"] == 1)


def test_licenses(spark, nothing):
    # Made-up notices: an exact phrase twice, a long notice with a missing word, near misses.
    notice = "Permission is hereby granted free of charge to any person getting a copy of this software"
    rows = [(1, "Used under the MIT License. Under the MIT-License!"), (2, notice), (3, "under the mit"), (4, "Apache  License, Version 2.0"), (5, None)]
    found = {r["doc_id"]: r for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(s["label"], s["first"], s["exact"]) for s in found[1]["spans"]] == [("mit", 1, True), ("mit", 5, True)]
    assert [(s["label"], s["exact"]) for s in found[2]["spans"]] == [("mit", False)]
    assert found[3]["spans"] == [] and found[4]["spans"][0]["label"] == "apache-2" and found[5]["n_words"] == 0
    assert find_licenses(nothing).count() == 0


def test_changed_words_in_licenses(spark):
    # Made-up notices: usual variants, a few words said over and over, the same before a notice, other licences.
    again = "of this software " * 9
    notice = "permission is hereby granted free of charge to any person obtaining a copy of this software"
    texts = {
        "Licensed under a Creative Commons Attribution": ["cc-by"], "subject to the conditions of the Mozilla Public License": ["mpl"],
        again: [], again + notice: ["mit"], "subject to the terms of the Eclipse Public License": [], f"{notice} and {notice}": ["mit", "mit"],
    }
    rows = spark.createDataFrame([(k, f"so {text} it is") for k, text in enumerate(texts)], "doc_id long, text string")
    found = find_licenses(rows).orderBy("doc_id").collect()
    assert [[s["label"] for s in r["spans"]] for r in found] == [*texts.values()]


def test_private_data(spark):
    # Made-up contact data; the card number only passes the checksum.
    text = "mail jo.doe+x@mail.example.org or 10.0.0.255, card 4111 1111 1111 1111, call +1 (555) 010-9999. No: 300.1.1.1"
    spans = [(kind, text[a:b]) for kind, a, b in pattern_spans(text)]
    assert spans == [(0, "jo.doe+x@mail.example.org"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-9999")]
    rows = spark.createDataFrame([(i, f"note {i} " + text) for i in range(40)] + [(50, None), (51, "9" * 50_000), (52, "a@" * 20_000)], "doc_id long, text string")
    found = {r["doc_id"]: r["found"] for r in rows.select("doc_id", private_spans("text", fit_private_data(rows)).alias("found")).collect()}
    assert len(found[3]["exact"]) == 4 and found[50]["exact"] == found[50]["tagged"] == found[51]["exact"] == []


def test_quality_depends_on_the_text_alone(spark):
    # Made-up texts: equal ones side by side, and a passage that is moved by one byte.
    draw = np.random.default_rng(4)
    model = spark.sparkContext.broadcast((draw.normal(0, 1, (WIDTH, 256, FILTERS)).astype(np.float32), draw.normal(0, 0.1, 2 * FILTERS), 0.0))
    texts = ["yes"] * 3 + [" " * k + "some passage" + " " * (41 - k) for k in (20, 21)]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").coalesce(1)
    found = [r["score"] for r in rows.select("k", quality_score("text", model).alias("score")).orderBy("k").collect()]
    assert found[:3] == pytest.approx([found[0]] * 3) and found[3] == pytest.approx(found[4])


def test_classifiers_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    for fit, score, label, cut in ((fit_toxicity, toxicity_score, "toxic", 0.7), (fit_quality, quality_score, "quality", 0.3)):
        model = fit(docs, labels.where(~held_out))
        judged = docs.join(labels.where(held_out), "doc_id").select(label, (score("text", model) >= cut).cast("int").alias("said"))
        right = judged.agg(F.avg((F.col("said") == F.col(label)).cast("double"))).first()[0]
        assert right > 0.95
        if label == "toxic":
            caught, alarms = (judged.where(f"toxic = {k}").agg(F.avg("said")).first()[0] for k in (1, 0))
            assert caught >= 0.78 and alarms <= 0.02
    assert 0 <= spark.createDataFrame([(None,)], "text string").select(score("text", model)).first()[0] <= 1


def test_linked_sets_share_a_part_and_ties_grow_with_the_rows(spark):
    """Made-up sets at the very edge of a link, and small groups of near copies."""
    rng = np.random.default_rng(4)
    frequent = np.sort(rng.integers(0, 1 << 63, 50, dtype=np.uint64))
    for percent in (50, 80, 85, 95):
        for size in (6, 9, 20, 21, 64, 300):
            for _ in range(20):
                pool = np.concatenate((frequent[:5], rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)))
                a = pool[:size]
                lost = size * (100 - percent) // (100 + percent)
                b = np.concatenate((a[lost:], pool[size : size + lost])) if rng.random() < 0.5 else a[: -(-percent * size // 100)]
                if len(np.intersect1d(a, b)) == size:
                    continue
                found = [set(np.concatenate(list(set_parts(np.sort(x), frequent, percent))).tolist()) for x in (a, b)]
                assert found[0] & found[1]
    groups = [(12 * g + k, " ".join(f"g{g}w{i}" for i in range(80)) + f" {k}") for g in range(20) for k in range(12)]
    ties = _candidates(spark.createDataFrame(groups, "id long, text string"), frequent, 4, 85).distinct().collect()
    assert len({t["b"] for t in ties}) >= 20 and len(ties) <= 2 * len(groups)
