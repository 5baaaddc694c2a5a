"""Dormancy risk: learn from usage and idle history who goes dormant, and score everyone.

Training examples are taken at a cutoff ``horizon`` days before the as-of day:
features describe each cohort key's history up to the cutoff, and the label is
whether the key then stays idle for the whole ``horizon`` (its counter on the
as-of day is at least ``horizon``).  Keys already idle that long at the cutoff
are no examples: their fate is known from the counter alone.  The fitted model scores every key with the
same features computed at the as-of day, i.e. the risk of being dormant
``horizon`` days later.  Keys are split into training and held-out sets by a
hash of the key, so the split is stable across runs.

Features and labels are per-key aggregates (one shuffle by key); the model is
Spark ML logistic regression, fitted with distributed gradient steps.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quietline.params import RunParams
from quietline.schemas import MEASURES
from quietline.sources.writers import new_run_dir

NUMERIC_FEATURES = [
    "IND_AT_CUTOFF",
    "ACTIVE_DAYS_7",
    "ACTIVE_DAYS_30",
    "MAX_IND",
    "MEAN_IND_30",
    "VOICE_30",
    "DATA_30",
    "MESSAGES_30",
    "CHARGE_30",
    "TENURE_DAYS",
    "PREPAID",
]
HELD_OUT_BUCKETS = 5  # one bucket in five is held out


class RiskResult(NamedTuple):
    model: PipelineModel  # also saved under the shared folder
    scores: DataFrame
    held_out_auc: float
    idle_days_auc: float  # of the idle counter alone, on the same keys


def history_features(counter: DataFrame, ledger: DataFrame, cohort: DataFrame, cutoff: dt.date) -> DataFrame:
    """Per cohort key: idle and usage history on and before ``cutoff``."""
    cut = F.lit(cutoff)
    days_back = F.datediff(cut, F.col("period"))
    past = counter.where(F.col("period") <= cut)
    idle = past.groupBy(F.col("subs_key").alias("SUBS_KEY"), F.col("ban_key").alias("BAN_KEY")).agg(
        F.max(F.when(days_back == 0, F.col("ind"))).alias("IND_AT_CUTOFF"),
        F.count(F.when((days_back < 7) & (F.col("ind") == 0), 1)).alias("ACTIVE_DAYS_7"),
        F.count(F.when((days_back < 30) & (F.col("ind") == 0), 1)).alias("ACTIVE_DAYS_30"),
        F.max("ind").alias("MAX_IND"),
        F.avg(F.when(days_back < 30, F.col("ind"))).alias("MEAN_IND_30"),
    )
    recent = ledger.where(
        (F.col("PERIOD") <= cut) & (F.col("PERIOD") > F.lit(cutoff - dt.timedelta(days=30)))
    ).groupBy("SUBS_KEY", "BAN_KEY").agg(*[F.sum(m).alias(m) for m in MEASURES])
    profile = cohort.select(
        "SUBS_KEY",
        "BAN_KEY",
        F.coalesce(F.col("PP_GROUP_TYPE"), F.lit("OTHER")).alias("PP_GROUP_TYPE"),
        F.coalesce(F.col("PREPAID_IND"), F.lit(-1)).cast("double").alias("PREPAID"),
        F.coalesce(F.datediff(cut, F.col("INFLOW_PERIOD")), F.lit(0)).cast("double").alias("TENURE_DAYS"),
    )
    joined = profile.join(idle, ["SUBS_KEY", "BAN_KEY"], "left").join(recent, ["SUBS_KEY", "BAN_KEY"], "left")
    zero = F.lit(0.0)
    return joined.select(
        "SUBS_KEY",
        "BAN_KEY",
        "PP_GROUP_TYPE",
        F.coalesce(F.col("IND_AT_CUTOFF").cast("double"), zero).alias("IND_AT_CUTOFF"),
        F.coalesce(F.col("ACTIVE_DAYS_7").cast("double"), zero).alias("ACTIVE_DAYS_7"),
        F.coalesce(F.col("ACTIVE_DAYS_30").cast("double"), zero).alias("ACTIVE_DAYS_30"),
        F.coalesce(F.col("MAX_IND").cast("double"), zero).alias("MAX_IND"),
        F.coalesce(F.col("MEAN_IND_30"), zero).alias("MEAN_IND_30"),
        F.coalesce(F.col("VOICE_DUR_MIN"), zero).alias("VOICE_30"),
        F.coalesce(F.col("DATA_VLM_MB"), zero).alias("DATA_30"),
        F.coalesce(F.col("OUT_SMS_AMT") + F.col("OUT_MMS_AMT"), F.lit(0)).cast("double").alias("MESSAGES_30"),
        F.coalesce(F.col("CHARGE_AMT"), zero).alias("CHARGE_30"),
        "TENURE_DAYS",
        "PREPAID",
    )


def _pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="PP_GROUP_TYPE", outputCol="_group_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["_group_idx"], outputCols=["_group_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=NUMERIC_FEATURES, outputCol="_numeric"),
            StandardScaler(inputCol="_numeric", outputCol="_scaled"),
            VectorAssembler(inputCols=["_scaled", "_group_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def score_dormancy_risk(
    counter: DataFrame, ledger: DataFrame, cohort: DataFrame, params: RunParams, horizon: int = 30
) -> RiskResult:
    """Fit on history up to ``as_of - horizon``, check on held-out keys, score everyone at ``as_of``."""
    if horizon <= 0 or horizon >= params.lookback:
        raise ValueError(f"horizon must lie between 1 and the look-back, got {horizon}")
    cutoff = params.as_of - dt.timedelta(days=horizon)
    label = counter.where(F.col("period") == F.lit(params.as_of)).select(
        F.col("subs_key").alias("SUBS_KEY"),
        F.col("ban_key").alias("BAN_KEY"),
        (F.col("ind") >= horizon).cast("double").alias("label"),
    )
    spark = counter.sparkSession
    # Written once: the fit passes over its examples many times.
    examples_path = new_run_dir(spark, "dormancy_risk_examples")
    history = history_features(counter, ledger, cohort, cutoff).where(F.col("IND_AT_CUTOFF") < horizon)
    history.join(label, ["SUBS_KEY", "BAN_KEY"]).write.parquet(examples_path)
    examples = spark.read.parquet(examples_path)
    bucket = F.pmod(F.xxhash64("SUBS_KEY", "BAN_KEY"), F.lit(HELD_OUT_BUCKETS))
    train = examples.where(bucket != 0)
    held_out = examples.where(bucket == 0)
    fitted = _pipeline().fit(train)
    # The saved copy carries no training summary, so it can be shipped to executors.
    model_path = new_run_dir(spark, "dormancy_risk_model")
    fitted.write().save(model_path)
    model = PipelineModel.load(model_path)
    area = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC")
    auc = area.evaluate(model.transform(held_out))
    idle_auc = area.evaluate(held_out.select("label", F.col("IND_AT_CUTOFF").alias("rawPrediction")))
    current = history_features(counter, ledger, cohort, params.as_of)
    return RiskResult(model, _scores(model.transform(current)), float(auc), float(idle_auc))


def _scores(scored: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        "SUBS_KEY",
        "BAN_KEY",
        vector_to_array("probability")[1].alias("DORMANCY_RISK"),
        F.col("IND_AT_CUTOFF").cast("int").alias("IND_ON_AS_OF"),
        F.col("ACTIVE_DAYS_30").cast("int").alias("ACTIVE_DAYS_30"),
    )
