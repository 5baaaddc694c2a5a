"""Fitting small models on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, most: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``most`` labelled texts as rows ``(key, text, label)``, the same on every run.

    Rows without a label, text or id are left out.
    """
    key = F.xxhash64(id_col)
    chosen = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("label"))
        .orderBy(F.xxhash64("id"), "id").limit(most)
    )
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), key.alias("key"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("key", "text", "label")


def fit_on_sample(sample: DataFrame, fit: Callable):
    """Run ``fit(texts, labels)`` over a bounded sample in one task and bring back what it returns.

    ``fit`` must accept a sample without texts, and return a model that leaves texts alone.
    """

    def run(batches):
        rows = sorted(row for b in batches for row in zip(*(b[k].to_pylist() for k in ("key", "text", "label")), strict=True))
        model = fit([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else fit([], [])
