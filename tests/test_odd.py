"""Tables with NULLs, repeated rows and repeated keys."""

import pytest

from quietline import jobs
from tests.oracle import connect


def test_cohort_with_repeated_key_is_rejected(spark, odd_dir):
    con = connect(odd_dir)
    from quietline.plans.stages import DORMANCY_CTES_SQL

    repeats = con.execute(
        DORMANCY_CTES_SQL + "SELECT count(*) FROM (SELECT SUBS_KEY, BAN_KEY FROM cohort GROUP BY ALL HAVING count(*) > 1)"
    ).fetchall()[0][0]
    if repeats == 0:
        pytest.skip("no repeated cohort key in these tables")
    with pytest.raises(ValueError, match="repeats key"):
        jobs.subscriber_base(spark, odd_dir)
