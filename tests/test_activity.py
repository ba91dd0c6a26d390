"""Responses, labels, event mix and poll report against reference SQL."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, run_sql
from forgepulse.marts import activity

CASES = [
    (activity.first_response_days, activity.FIRST_RESPONSE_DAYS_SQL, ["repo_full_name"]),
    (activity.label_breakdown, activity.LABEL_BREAKDOWN_SQL, ["repo_full_name", "label"]),
    (activity.producer_poll_report, activity.PRODUCER_POLL_REPORT_SQL, ["poll_id"]),
]


@pytest.mark.parametrize(("query", "sql", "keys"), CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql, keys):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), run_sql(sql, root), keys)


def test_shares_of_a_day_sum_to_one(spark, odd):
    days = activity.event_type_mix(spark, odd).groupBy("day", "repo_name").agg(F.sum("share").alias("total")).collect()
    assert days and all(d.total == pytest.approx(1) for d in days)
