"""The cohort with past profiles, and the split of a busy subscriber's records."""

import pytest

from quietline import schemas
from quietline.operators.cohort import join_subscriber_history
from quietline.plans import steps
from tests.hand_case import SNAPSHOT, frame

# Made-up periods around December 2023: SUBS_KEY, VALID_FROM, VALID_TO, BAN_KEY, activation, type, prepaid, plan.
PERIODS = """
1,2023-01-01,,10,2022-05-17,1,1,1
2,2023-01-01,2023-12-15,10,2022-05-17,1,1,1
2,2023-12-10,2024-02-01,10,2022-05-17,2,1,2
2,2024-01-01,,10,2022-05-17,1,1,3
3,2023-12-20,2023-12-05,10,2022-05-17,1,1,1
4,2023-12-31,2023-12-31,10,,1,1,4
4,2023-12-31,2023-12-31,10,,1,1,4
5,2023-01-01,2023-11-30,10,2022-05-17,1,1,1
5,2024-01-01,,10,2022-05-17,1,1,1
6,2023-01-01,2023-12-01,11,2022-05-17,1,1,6
6,2023-12-02,,12,2022-05-17,1,1,7
"""


def test_each_subscriber_has_the_profile_of_the_month(spark):
    rows = frame(spark, SNAPSHOT, "\n".join(f"2023-12-01,{k},{11 if k == 6 else 10},1,A" for k in range(1, 7)))
    found = join_subscriber_history(rows, frame(spark, schemas.SUBSCRIBER_HISTORY, PERIODS), "2023-12-01").collect()
    # Overlapping periods: the later one. A reversed one, a gap over the month and a period that began later: none.
    assert sorted((r["SUBS_KEY"], r["CURR_PRICE_PLAN_KEY"]) for r in found) == [(1, 1), (2, 2), (4, 4), (6, 6)]


def test_a_busy_subscriber_is_split_over_tasks(spark, small_dir, scratch):
    for name in schemas.RAW_TABLES:
        # Only rows from several map tasks can be split.
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(8).write.parquet(f"{scratch}/{name}.parquet")
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2", "spark.sql.files.maxPartitionBytes": "32k", "spark.sql.files.openCostInBytes": "1k",
    }
    old = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        found = steps.restrict_to_cohort(spark, scratch)
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_a_missing_folder_is_named(spark, scratch):
    from quietline.jobs import dormancy_run_from_folders

    with pytest.raises(FileNotFoundError, match="12-2023"):
        dormancy_run_from_folders(spark, scratch, "2024-03-20")
