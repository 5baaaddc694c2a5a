"""A training corpus from raw documents: five stages, each written before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quietline.llm.bpe import encode_text, load_bpe
from quietline.llm.exact_dedup import exact_duplicates
from quietline.llm.mixing import mix_sources
from quietline.llm.ngram_join import jaccard_components
from quietline.llm.toxicity import fit_toxicity, toxicity_score
from quietline.sources.writers import new_run_dir

#: Score from which a document counts as toxic.
TOXIC = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity_score("text", model) < TOXIC)


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id, null or not, isn't among ``ids``."""
    ids = ids.select(F.col("doc_id").alias("dropped"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["dropped"]), "left_anti")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text: the one with the smallest id. Rows that repeat id and text become one."""
    copies = exact_duplicates(docs, keep="smallest")
    dropped = copies.groupBy("doc_id").agg(F.bool_or("kept").alias("kept")).where("NOT kept")
    return _without(docs, dropped).dropDuplicates(["doc_id", "text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word 5-grams overlap by 80 % or more: the one with the smallest id.

    Rows that share an id stay or go together; they stay if one of them is the first of its group.
    """
    groups = jaccard_components(docs, width=5, percent=80)
    dropped = groups.groupBy("doc_id").agg(F.max("component_id").alias("component_id")).where("component_id <> doc_id")
    return _without(docs, dropped)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    mixed = mix_sources(docs).groupBy(F.col("doc_id").alias("taken")).agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = docs.join(mixed, docs["doc_id"].eqNullSafe(mixed["taken"]))
    each = F.explode(F.sequence(F.lit(1), mixed["copies"])).alias("number of the copy")
    return taken.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), each).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document of the mix."""
    ids = docs.select("doc_id", "source", encode_text("text", load_bpe(spark)).alias("token_ids"))
    return ids.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix),
    ("byte-level BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is kept in the shared folder as Parquet."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
