"""The corpus pipeline on made-up documents with extra columns whose names the stages use themselves, and models without labels."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quietline.llm.private_data import fit_private_data, private_spans
from quietline.llm.quality import fit_quality, quality_score
from quietline.llm.toxicity import fit_toxicity, toxicity_score

CLASHES = ["dropped", "taken", "copies", "col", "id", "row", "kept", "n"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Ids below 100: clean texts. From 100: their exact copies, from 200 near copies, from 300 toxic ones; 400 to 402 odd rows."""
    draw = random.Random(8)
    clean = [" ".join(f"word{draw.randrange(900)}" for _ in range(80)) for _ in range(60)]
    toxic = [" ".join(["vile", "insult"] * 6 + [f"word{draw.randrange(900)}" for _ in range(40)]) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(clean)] + [(100 + i, clean[i]) for i in range(10)] + [(200 + i, clean[i] + " more") for i in range(10)]
    rows += [(300 + i, t) for i, t in enumerate(toxic)] + [(400, None), (401, ""), (402, None)]
    docs = spark.createDataFrame([(i, t, "ab"[i % 2]) for i, t in rows], "doc_id long, text string, source string")
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.select("*", *[F.lit(name).alias(name) for name in CLASHES]).write.parquet(f"{path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(300 <= i < 400), 1) for i, t in rows if t], "doc_id long, toxic int, quality int")
    labels.write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_take_effect_and_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted(r[0] for r in df.select("doc_id").collect())
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], folder).checkpoint())
        assert kept[-1].columns == docs.columns
        assert kept[-1].where(" OR ".join(f"{name} <> '{name}'" for name in CLASHES)).count() == 0
    clean = list(range(60))
    assert ids(kept[1]) == [*clean, *range(100, 110), *range(200, 210), 400, 401, 402]
    # Null and empty texts are copies of each other.
    assert ids(kept[2]) == [*clean, *range(200, 210), 400]
    assert ids(kept[3]) == [*clean, 400]
    assert set(ids(kept[4])) <= {*clean, 400} and kept[4].count() > 40


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "source", "token_ids", "n_tokens"] and found.where("n_tokens <> size(token_ids)").count() == 0


def test_no_labels_and_no_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("false")
    for fit, score in ((fit_toxicity, toxicity_score), (fit_quality, quality_score)):
        assert docs.select(score("text", fit(docs, labels)).alias("score")).where("score <> 0.5").count() == 0
    for table in (docs.where("false"), docs.where("doc_id = 401")):
        found = docs.select(private_spans("text", fit_private_data(table)).alias("found"))
        assert found.where("size(found.tagged) > 0").count() == 0
