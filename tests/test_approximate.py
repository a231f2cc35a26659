"""Approximate aggregates stay within their stated error, checked against exact values."""

from __future__ import annotations

import math

from compare import duck

from repotrend.operators import marts_sql
from repotrend.plans import jobs


def _exact_language_rows(small):
    con = duck(small)
    sql = f"WITH gm AS ({marts_sql.GROWTH_METRICS_SQL}) SELECT primary_language, owner, stars_count FROM gm"
    by_language = {}
    for language, owner, stars in con.sql(sql).fetchall():
        if language is not None:
            by_language.setdefault(language, []).append((owner, stars))
    return by_language


def _median_rank_ok(values, median):
    values = sorted(v for v in values if v is not None)
    n = len(values)
    target = next(i for i, v in enumerate(values, 1) if 2 * i >= n)  # rank of the lower median
    slack = max(1, math.ceil(0.01 * n))
    ranks = [i for i, v in enumerate(values, 1) if v == median]
    return bool(ranks) and any(abs(r - target) <= slack for r in ranks)


def test_approximate_median_rank_error(spark, small):
    exact = _exact_language_rows(small)
    for row in jobs.median_stars_approx(spark, small).collect():
        assert _median_rank_ok([s for _, s in exact[row["language"]]], row["median_stars"]), row


def test_language_trends_median_and_columns(spark, small):
    exact = _exact_language_rows(small)
    trends = {r["language"]: r for r in jobs.language_trends(spark, small).collect()}
    stats = {r["language"]: r for r in jobs.language_stats(spark, small).collect()}
    assert set(trends) == set(exact) == set(stats)
    for language, row in trends.items():
        assert _median_rank_ok([s for _, s in exact[language]], row["median_stars"])
        for column in stats[language].asDict():
            assert row[column] == stats[language][column], (language, column)


def test_approximate_owner_counts(spark, small):
    exact = _exact_language_rows(small)
    for row in jobs.approx_unique_owners(spark, small).collect():
        owners = {o for o, _ in exact[row["language"]] if o is not None}
        want = len(owners)
        got = row["approx_unique_owners"]
        assert row["repo_count"] == len(exact[row["language"]])
        if want <= 20:
            assert got == want
        else:
            assert abs(got - want) <= round(0.05 * want), (row["language"], got, want)
