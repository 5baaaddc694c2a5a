"""Clusters, spelling variants and repeated passages on small made-up tables, compared with plain Python over the same rows."""

import collections
import hashlib
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quietline.llm.centroids import cluster_vectors
from quietline.llm.repeats import remove_repeats
from quietline.llm.spelling import letter_runs, spelling_variants

SIZE = 6


def _vectors():
    rng = random.Random(5)
    middles = [[rng.uniform(-1, 1) for _ in range(SIZE)] for _ in range(5)]
    rows = [(i, [x + rng.gauss(0, 0.15) for x in rng.choice(middles)]) for i in range(300)]
    odd = [None, [], [0.5] * (SIZE - 1), [0.5] * (SIZE + 1), [None] + [0.5] * (SIZE - 1), [float("nan")] * SIZE, [float("inf")] * SIZE]
    copies = [(7, rows[7][1])] * 3 + [(1000 + i, [0.25] * SIZE) for i in range(4)]
    return rows + [(500 + i, v) for i, v in enumerate(odd)] + copies + [(None, [0.1] * SIZE)]


def _clustered(rows, k, rounds):
    """Cluster and squared distance of each usable vector by trying all centroids."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v and len(v) == SIZE and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((r for r in kept if r[0] is not None), key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in order[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    nearest = lambda v: min((away(v, c), j) for j, c in enumerate(centres))
    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        for j, vs in members.items():
            centres[j] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    return collections.Counter((i, nearest(v)[1], nearest(v)[0], tuple(centres[nearest(v)[1]])) for i, v in kept)


@pytest.mark.parametrize("k", [1, 2, 9])
def test_clusters_equal_a_full_search(spark, k):
    rows = _vectors()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("clash"))
    found = cluster_vectors(table, size=SIZE, k=k, rounds=3).collect()
    want = _clustered(rows, k, 3)
    assert collections.Counter((r["vec_id"], r["cluster"], r["distance"], tuple(r["centroid"])) for r in found) == want
    assert {r["inertia"] for r in found} == {sum(key[2] * n for key, n in want.items())}


def test_few_vectors_none_and_large_ones(spark):
    table = spark.createDataFrame([(1, [0.0] * SIZE), (2, [1.0] * SIZE)], "vec_id long, embedding array<float>")
    assert {r["distance"] for r in cluster_vectors(table, size=SIZE, k=5).collect()} == {0}
    assert cluster_vectors(table.where("false"), size=SIZE).count() == 0
    with pytest.raises(Exception, match="too large"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * SIZE)], table.schema), size=SIZE).count()


def _one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _forms(words):
    counts = {w: n for w, n in collections.Counter(w for w in words if w and len(w) >= 5).items() if n >= 3}
    near = {w: [x for x in counts if x != w and abs(len(x) - len(w)) < 2 and _one_edit(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in near.items() if xs}
    form = {w: x for w, x in best.items() if counts[x] >= 2 * counts[w]}
    rows = set()
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))))
    return rows


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(3)
    # Few letters give dense neighbourhoods, and grams with far more words than a short list holds.
    dense = ["".join(p) for p in itertools.product("ab", repeat=7)] + ["".join(p) for p in itertools.product("abé", repeat=5)]
    chain = ["kettle"] * 40 + ["ketle"] * 12 + ["ketlle"] * 4 + ["kettles"] * 3
    words = [w for w in dense for _ in range(rng.choice([1, 3, 4, 9, 20]))] + chain + [None, "", "abc", "abc", "abc", "x" * 400] * 3
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    assert {tuple(r) for r in spelling_variants(table).collect()} == _forms(words)
    assert spelling_variants(table.where("false")).count() == 0


def test_letter_runs(spark):
    row = spark.createDataFrame([("Ärger's ÉTUDE, don't x2y Ωmega",)], "text string").select(letter_runs("text")).first()
    assert row[0] == ["Ärger", "s", "Étude", "don", "t", "x", "y", "mega"]


def _without_repeats(rows, width):
    docs = [(i, (t or "").encode().split()) for i, t in rows]
    seen = collections.Counter(tuple(w[k : k + width]) for _, w in docs for k in range(len(w) - width + 1))
    out = []
    for i, words in docs:
        gone = {j for k in range(len(words) - width + 1) if seen[tuple(words[k : k + width])] > 1 for j in range(k, k + width)}
        out.append((i, len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()))
    return collections.Counter(out)


def _passages():
    """Made-up texts: shared passages in other surroundings, edited copies, runs of one word, periods, repeats within a text."""
    rng = random.Random(11)
    new = lambda n, kinds=10_000: [f"w{rng.randrange(kinds)}" for _ in range(n)]
    shared = [new(n) for n in (34, 35, 36, 60, 200)]
    rows = [new(rng.randrange(200)) + rng.choice(shared) + new(rng.randrange(80)) for _ in range(60)]
    for text in rows[:15]:
        copy = list(text)
        copy[rng.randrange(len(copy))] = "edited"
        rows.append(copy)
    rows += [["a"] * n for n in (34, 35, 36, 500)] + [["b"] + ["a"] * 40 + ["c"], ["x", "y"] * 50, ["x", "y", "z"] * 40, new(300, 2), new(400, 2)]
    rows += [shared[3] + new(5) + shared[3], rows[0], []]
    texts = [(i, " ".join(r)) for i, r in enumerate(rows)]
    return texts + [texts[3], (None, texts[4][1]), (None, "lone"), (900, None), (901, " \n "), (902, "é 中 " * 40), (903, "W1\t" + texts[5][1])]


@pytest.mark.parametrize("width", [35, 12])
def test_repeats_equal_a_count_of_all_windows(spark, width):
    rows = _passages()
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("name", F.lit("clash")).repartition(5)
    found = remove_repeats(table, width=width).collect()
    assert collections.Counter(tuple(r) for r in found) == _without_repeats(rows, width)
    assert remove_repeats(table.where("false")).count() == 0
