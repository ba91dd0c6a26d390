"""Community and monitoring marts: exact ones against reference SQL, the
approximate ones against exact answers within their stated error."""

import pytest

from compare import assert_same_rows, run_sql
from forgepulse.marts import community, monitoring

CASES = [
    (community.community_trend, community.COMMUNITY_TREND_SQL, ["repo_full_name"]),
    (community.contributor_retention, community.CONTRIBUTOR_RETENTION_SQL, ["repo_full_name", "cohort_month"]),
    (monitoring.raw_table_profile, monitoring.RAW_TABLE_PROFILE_SQL, ["table_name"]),
]


@pytest.mark.parametrize("query,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, query, sql, keys):
    root = request.getfixturevalue(which)
    assert_same_rows(query(spark, root), run_sql(sql, root), keys)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_within_tolerance(spark, request, which):
    root = request.getfixturevalue(which)
    exact = run_sql(community.CONTRIBUTIONS_SQL + """
        SELECT repo_full_name, count(DISTINCT author_login) AS n FROM items
        WHERE author_login IS NOT NULL GROUP BY ALL""", root)
    got = community.approx_distinct_contributors(spark, root).toPandas()
    assert len(got) == len(exact) == got.repo_full_name.nunique()
    m = got.merge(exact, on="repo_full_name")
    assert len(m) == len(exact)
    for _, r in m.iterrows():
        allowed = 2 if r.n < 40 else 0.05 * r.n
        assert abs(r.approx_contributors - r.n) <= allowed, r.to_dict()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_percentiles_rank_error(spark, request, which):
    root = request.getfixturevalue(which)
    ds = run_sql("""
        SELECT repo_full_name, date_diff('day', CAST(timezone('UTC', TRY_CAST(created_at AS TIMESTAMPTZ)) AS DATE),
                                          CAST(timezone('UTC', TRY_CAST(closed_at AS TIMESTAMPTZ)) AS DATE)) AS d
        FROM issues QUALIFY row_number() OVER (PARTITION BY id
             ORDER BY timezone('UTC', TRY_CAST(updated_at AS TIMESTAMPTZ)) DESC) = 1""", root).dropna()
    groups = {k: sorted(v.astype(int)) for k, v in ds.groupby("repo_full_name").d}
    got = community.approx_resolution_percentiles(spark, root).toPandas()
    assert sorted(got.repo_full_name) == sorted(groups)
    for _, r in got.iterrows():
        vals = groups[r.repo_full_name]
        n = len(vals)
        assert r.closed_with_date == n
        slack = max(1.0, 0.01 * n)
        for q, v in ((0.5, r.approx_median_days), (0.9, r.approx_p90_days)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r.to_dict(), v)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= slack or (min(ranks) <= target <= max(ranks))
