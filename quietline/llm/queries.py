"""Ready-to-run corpus jobs over a folder of tables, as functions of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quietline.llm.bpe import load_bpe, round_trip
from quietline.llm.centroids import cluster_vectors
from quietline.llm.exact_dedup import exact_duplicates
from quietline.llm.licenses import find_licenses
from quietline.llm.mixing import mix_sources
from quietline.llm.ngram_join import jaccard_components
from quietline.llm.private_data import KINDS, fit_private_data, private_spans
from quietline.llm.quality import fit_quality, quality_score
from quietline.llm.repeats import remove_repeats
from quietline.llm.toxicity import fit_toxicity, toxicity_score


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-copy groups of all documents: word 4-gram sets that overlap by 85 % or more."""
    return jaccard_components(read(spark, data_dir, "documents"), width=4, percent=85)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of each text stays: the one with the largest id."""
    return exact_duplicates(read(spark, data_dir, "documents"), keep="largest")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of the sources by weights 5, 2, 1."""
    return mix_sources(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of each document, with the places of the exact phrases."""
    found = find_licenses(read(spark, data_dir, "documents"))
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(F.transform(exact, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(exact, lambda s: s["first"])).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    coded = read(spark, data_dir, "documents").select("doc_id", round_trip("text", load_bpe(spark)).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; two thirds of the labels are learnt from, the rest is held out."""
    return _scored(spark, data_dir, fit_toxicity, toxicity_score, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, 0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; four fifths of the labels are learnt from, the rest is held out."""
    return _scored(spark, data_dir, fit_quality, quality_score, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, 0.3)


def _scored(spark: SparkSession, data_dir: str, fit, score, held_out: Column, least: float) -> DataFrame:
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, data_dir, "labels").where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), score("text", model).alias("score")).withColumn(
        "predicted", (F.col("score") >= least).cast("int")
    )


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", private_spans("text", fit_private_data(docs)).alias("found"))
    kinds = F.array(*[F.lit(kind) for kind in KINDS])
    named = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda k: F.size(F.filter("found.exact", lambda s: s["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
        F.sha2(named(F.col("found.exact")).cast("binary"), 256).alias("base_sha256"),
        named(F.array_sort(F.concat("found.exact", "found.tagged"))).alias("spans"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among 40, with the spread of the clusters and a digest of each centroid."""
    return cluster_vectors(read(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256).alias("centroid_sha256"),
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeated passages of 35 words or more take away, and a digest of the rest."""
    kept = remove_repeats(read(spark, data_dir, "documents"), width=35, shape=lambda text: F.sha2(text.cast("binary"), 256))
    return kept.withColumnRenamed("kept", "kept_sha256")
