"""The dormancy risk model tells more than the idle counter about subscribers who are not dormant yet."""

import os

from quietline.operators.ledger import daily_ledger
from quietline.params import RunParams
from quietline.plans import run, stages
from quietline.plans.risk import score_dormancy_risk
from quietline.sources.tables import RawTables
from tests.conftest import data_root


def test_model_beats_the_idle_counter_and_scores_every_key(spark, scratch):
    params, where = RunParams(), run.StageLocations(scratch + "/run")
    run.run_dormancy(spark, RawTables.from_folder(spark, os.path.join(data_root(), "sf0.1")), params, where)
    plan = run.written_plan(spark, params, where)
    ledger = daily_ledger(stages.ledger_rows(plan.activity, plan.post_charge, params))
    result = score_dormancy_risk(plan.counter, ledger, plan.cohort, params, horizon=30)
    assert result.held_out_auc > 0.9
    assert result.held_out_auc > result.idle_days_auc + 0.01
    scores = result.scores
    assert scores.count() == plan.cohort.count()
    assert scores.where("DORMANCY_RISK < 0 OR DORMANCY_RISK > 1 OR DORMANCY_RISK IS NULL").count() == 0
