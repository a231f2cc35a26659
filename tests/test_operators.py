"""Operator behaviour on small hand-built rows, including the awkward cases.

All repository names, ids and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from repotrend.functions import formats
from repotrend.operators import history as hist
from repotrend.operators import marts, metrics, reports
from repotrend.operators.merge import merge_snapshots, upsert_by_key
from repotrend.operators.ranking import ordered_position
from repotrend.sources import responses as resp

AS_OF = dt.date(2026, 3, 5)
NOW = dt.datetime(2026, 3, 5, 12, 0)


def _snapshots(spark, spec):
    rows = []
    for repo, points in spec.items():
        for days_back, stars in points:
            day = AS_OF - dt.timedelta(days=days_back)
            rows.append((repo, f"owner/repo{repo}", stars, day, dt.datetime.combine(day, dt.time(2))))
    return spark.createDataFrame(
        rows, "repo_id bigint, full_name string, stars_count bigint, snapshot_date date, extracted_at timestamp_ntz"
    )


# Days back -> stars, per repository: exact days, far edges, just outside, a tie
# between days 6 and 8, losses near the edges, and a zero gain.
GROWTH_CASES = {
    1: [(0, 1000), (1, 990), (7, 930), (30, 700)],
    2: [(0, 500), (3, 470), (9, 410), (32, 180)],
    3: [(0, 500), (4, 470), (10, 410), (33, 180)],
    4: [(0, 200), (6, 170), (8, 140)],
    5: [(0, 95), (1, 100), (5, 102), (28, 96)],
    6: [(0, 300), (1, 300)],
    7: [(1, 50)],
}

EXPECTED_GROWTH = {
    # repo: (gain 1d, gap, gain 7d, avg 7d, gain 30d, avg 30d)
    1: (10, 1, 70, 10.0, 300, 10.0),
    2: (30, 3, 90, 10.0, 320, 10.0),
    3: (None, None, None, None, None, None),
    4: (None, None, 30, 5.0, None, None),
    5: (-5, 1, -7, -1.4, -1, 0.0),
    6: (0, 1, None, None, None, None),
}


def test_star_growth_edges(spark):
    growth = hist.star_growth(_snapshots(spark, GROWTH_CASES), AS_OF)
    got = {
        r["repo_id"]: (
            r["stars_gained_1d"], r["days_since_last_snapshot"], r["stars_gained_7d"],
            r["avg_daily_stars_7d"], r["stars_gained_30d"], r["avg_daily_stars_30d"],
        )
        for r in growth.collect()
    }
    assert got == EXPECTED_GROWTH  # repository 7 has no snapshot today, so no row


def test_velocity_order(spark):
    growth = hist.star_growth(_snapshots(spark, GROWTH_CASES), AS_OF)
    ranked = ordered_position(
        growth, [F.col("stars_gained_1d").desc_nulls_last(), F.col("repo_id").asc()], "rank", buckets=3
    )
    order = [r["repo_id"] for r in ranked.orderBy("rank").collect()]
    assert order == [2, 1, 6, 5, 3, 4]


def test_duplicate_snapshot_days_reduce_to_latest_extraction(spark):
    day = AS_OF
    rows = spark.createDataFrame(
        [
            (1, "a/b", 10, day, dt.datetime(2026, 3, 5, 2)),
            (1, "a/b", 12, day, dt.datetime(2026, 3, 5, 3)),
            (1, "a/b", None, day, dt.datetime(2026, 3, 5, 4)),
            (1, "a/b", 5, day - dt.timedelta(days=1), dt.datetime(2026, 3, 4, 2)),
        ],
        "repo_id bigint, full_name string, stars_count bigint, snapshot_date date, extracted_at timestamp_ntz",
    )
    row = hist.star_growth(rows, AS_OF).first()
    assert (row["current_stars"], row["stars_gained_1d"]) == (12, 7)


def test_nearest_snapshot_long_form(spark):
    near = hist.nearest_snapshot(_snapshots(spark, GROWTH_CASES), AS_OF)
    got = {(r["repo_id"], r["horizon_days"]): (AS_OF - r["baseline_date"]).days for r in near.collect()}
    assert got[(4, 7)] == 6  # equal distance: the later date wins
    assert got[(2, 30)] == 32 and (3, 30) not in got


def test_previous_snapshot_ignores_today_and_old_rows(spark):
    prev = hist.previous_snapshot(_snapshots(spark, {1: [(0, 5), (4, 3)], 2: [(0, 5), (2, 4), (3, 2)]}), AS_OF)
    assert {r["repo_id"]: r["previous_stars"] for r in prev.collect()} == {2: 4}


def _observations(spark, rows):
    return spark.createDataFrame(
        rows,
        "repo_id bigint, full_name string, stars_count bigint, forks_count bigint, search_query string, "
        "load_id string, extracted_at timestamp_ntz, landed_at timestamp_ntz",
    )


def _raw_flags(spark, flags):
    return spark.createDataFrame(flags, "id bigint, fork boolean, archived boolean")


def test_backfill_picks_latest_count_and_first_name(spark):
    t = dt.datetime
    obs = _observations(spark, [
        (1, "old/name", 10, 0, "llm", "l1", t(2026, 3, 1, 2), t(2026, 3, 1, 3)),
        (1, "new/name", 15, 0, "llm", "l2", t(2026, 3, 1, 9), t(2026, 3, 9, 9)),  # landed late
        (1, None, 20, 0, "llm", "l3", t(2026, 3, 3, 2), t(2026, 3, 3, 2)),
        (1, "x/y", None, 0, "llm", "l3", t(2026, 3, 3, 5), t(2026, 3, 3, 5)),
        (1, "x/y", 30, 0, "llm", "l4", t(2026, 3, 8, 2), t(2026, 3, 8, 2)),
        (2, "fork/one", 30, 0, "llm", "l4", t(2026, 3, 8, 2), t(2026, 3, 8, 2)),
        (3, "gone/one", 30, 0, "llm", "l4", t(2026, 3, 8, 2), t(2026, 3, 8, 2)),
    ])
    raw = _raw_flags(spark, [(1, False, False), (2, True, False), (3, None, False)])
    got = {r["snapshot_date"].day: r for r in hist.backfill_star_history(obs, raw).collect()}
    assert set(got) == {1, 3, 8}
    assert (got[1]["full_name"], got[1]["stars_count"], got[1]["previous_stars"]) == ("old/name", 15, None)
    # the only named row of day 3 has no count, so it is ignored with its name
    assert (got[3]["full_name"], got[3]["stars_gained_1d"], got[3]["days_since_last_snapshot"]) == (None, 5, 2)
    assert got[8]["previous_stars"] is None  # five days back is beyond the lookback


def test_carry_forward_fills_run_dates(spark):
    t = dt.datetime
    obs = _observations(spark, [
        (1, "a/b", 10, 0, "llm", "l1", t(2026, 3, 1, 2), t(2026, 3, 1, 2)),
        (1, "a/b", 14, 0, "llm", "l2", t(2026, 3, 4, 2), t(2026, 3, 4, 2)),
    ])
    raw = _raw_flags(spark, [(1, False, False)])
    run_dates = spark.createDataFrame([(dt.date(2026, 3, d),) for d in (1, 2, 4, 5)], "snapshot_date date")
    got = {
        r["snapshot_date"].day: (r["stars_count"], r["stars_gained_1d"])
        for r in hist.backfill_carry_forward(obs, raw, run_dates, dt.date(2026, 3, 5)).collect()
    }
    assert got == {1: (10, None), 2: (10, 0), 4: (14, 4), 5: (14, 0)}


def test_exact_rounding(spark):
    df = spark.createDataFrame([(201, 200), (-7, 5), (-1, 30), (1, 0), (5, None)], "a bigint, b bigint")
    got = [r[0] for r in df.select(formats.ratio_rounded(F.col("a"), F.col("b"), 2)).collect()]
    assert got[:3] == [1.01, -1.4, -0.03] and got[3] is None and got[4] is None
    zero = df.select(formats.ratio_rounded(F.col("a"), F.col("b"), 1)).collect()[2][0]
    assert zero == 0.0 and str(zero) == "0.0"


COMPACT = {
    7: "7", 3408: "3,408", 9998: "9,998", 12340: "12.3K", 730060: "730.1K", 999940: "999.9K",
    2345678: "2.35M", 73000000: "73.00M",
}


def test_compact_numbers(spark):
    df = spark.createDataFrame([(k,) for k in COMPACT], "n bigint")
    got = {r["n"]: r["t"] for r in df.select("n", formats.compact_count(F.col("n")).alias("t")).collect()}
    assert got == COMPACT


def test_card_text(spark):
    long_text = "x" * 121
    df = spark.createDataFrame([("a" * 120,), (long_text,), ("",), (None,), ("<b>&'\"",)], "d string")
    got = [r[0] for r in df.select(formats.html_escaped(formats.shortened(F.col("d")))).collect()]
    assert got[0] == "a" * 120
    assert got[1] == "x" * 117 + "..."
    assert got[2] == got[3] == "No description available"
    assert got[4] == "&lt;b&gt;&amp;&#x27;&quot;"


def test_signed_velocity(spark):
    df = spark.createDataFrame([(2.5,), (-5.0,), (3.4,), (None,)], "v double")
    assert [r[0] for r in df.select(formats.signed_whole(F.col("v"))).collect()] == ["+2", "-5", "+3", None]


def _page(items, total=None):
    return json.dumps({"total_count": total if total is not None else len(items), "items": items})


def _items(n, start=0):
    return [{"id": start + i, "name": f"r{start + i}", "full_name": f"o/r{start + i}", "stargazers_count": 1000 - i,
             "owner": {"login": "o", "type": "User"}, "created_at": "2024-01-01T00:00:00Z"} for i in range(n)]


def test_valid_pages_follow_the_paging_client(spark):
    t = dt.datetime(2026, 3, 5, 2)
    rows = [
        # request a: full page, short page, then a page a client would never fetch
        ("L1", "search", "a", None, None, 1, 200, t, _page(_items(100))),
        ("L1", "search", "a", None, None, 2, 200, t, _page(_items(40, 100))),
        ("L1", "search", "a", None, None, 3, 200, t, _page(_items(100, 200))),
        # request b: page 2 missing, so page 3 is never read; a re-landed copy of page 1
        ("L1", "search", "b", None, None, 1, 200, t, _page(_items(100))),
        ("L1", "search", "b", None, None, 1, 200, t, _page(_items(100))),
        ("L1", "search", "b", None, None, 3, 200, t, _page(_items(100))),
        # request c: a rate-limited try, its retry, then a truncated body read as empty
        ("L1", "search", "c", None, None, 1, 403, t, "{}"),
        ("L1", "search", "c", None, None, 1, 200, t, _page(_items(100))),
        ("L1", "search", "c", None, None, 2, 200, t, _page(_items(100))[:50]),
        # a load with a server error contributes nothing
        ("L2", "search", "a", None, None, 1, 200, t, _page(_items(10))),
        ("L2", "search", "b", None, None, 1, 500, t, ""),
    ]
    responses = spark.createDataFrame(rows, resp_schema())
    kept = {(r["load_id"], r["search_query"], r["page"]) for r in resp.valid_pages(responses).collect()}
    assert kept == {("L1", "a", 1), ("L1", "a", 2), ("L1", "b", 1), ("L1", "c", 1)}
    assert [r["load_id"] for r in resp.failed_loads(responses).collect()] == ["L2"]
    # the second copy of page 1 adds no other rows, and the merge takes no notice of it
    assert resp.ingestible_records(responses).distinct().count() == 340
    empty = resp.ingestible_records(responses).limit(0)
    once = upsert_by_key(empty, resp.ingestible_records(responses.dropDuplicates()))
    assert sorted(map(str, upsert_by_key(empty, resp.ingestible_records(responses)).collect())) == sorted(map(str, once.collect()))


def resp_schema():
    from repotrend.functions.schemas import RESPONSES_DDL

    return RESPONSES_DDL


def test_flattened_items_parse_utc_times_and_absent_flags(spark):
    t = dt.datetime(2026, 3, 5, 2)
    body = _page([{"id": 1, "name": "n", "full_name": "o/n", "owner": {"login": "o", "type": "User"},
                   "license": None, "created_at": "2024-01-15T23:30:00Z"}])
    responses = spark.createDataFrame([("L", "search", "llm", None, None, 1, 200, t, body)], resp_schema())
    row = resp.flatten_records(responses).first()
    assert row["created_at"] == dt.datetime(2024, 1, 15, 23, 30)
    assert row["fork"] is None and row["license__name"] is None and row["owner__login"] == "o"


def _raw_rows(spark, rows):
    return spark.createDataFrame(rows, "id bigint, search_query string, extracted_at timestamp_ntz, stars bigint")


def test_upsert_is_idempotent_and_prefers_the_batch_on_ties(spark):
    t = dt.datetime(2026, 3, 5, 2)
    target = _raw_rows(spark, [(1, "llm", t, 10), (2, "rag", t, 20), (3, "ai", t, 30)])
    batch = _raw_rows(spark, [(1, "llm", t, 11), (2, "ai", t, 21), (2, "zeta", t - dt.timedelta(hours=1), 22),
                              (4, "nlp", t, 40), (4, "nlp", t, 40)])
    once = upsert_by_key(target, batch)
    twice = upsert_by_key(once, batch)
    got = {r["id"]: (r["search_query"], r["stars"]) for r in once.collect()}
    assert got == {1: ("llm", 11), 2: ("rag", 20), 3: ("ai", 30), 4: ("nlp", 40)}
    assert sorted(once.collect()) == sorted(twice.collect())


def test_snapshot_merge_keeps_first_name_and_is_idempotent(spark):
    cols = "repo_id bigint, full_name string, stars_count bigint, snapshot_date date"
    history = spark.createDataFrame([
        (1, "first/name", 10, AS_OF), (2, "b/b", 5, AS_OF), (1, "x/x", 7, AS_OF - dt.timedelta(days=1)),
    ], cols)
    batch = spark.createDataFrame([(1, "renamed/now", 12, AS_OF), (3, "c/c", 1, AS_OF)], cols)
    once = merge_snapshots(history, batch, AS_OF)
    twice = merge_snapshots(once, batch, AS_OF)
    got = sorted((r["repo_id"], r["full_name"], r["stars_count"], r["snapshot_date"].day) for r in once.collect())
    assert got == [(1, "first/name", 12, 5), (1, "x/x", 7, 4), (2, "b/b", 5, 5), (3, "c/c", 1, 5)]
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize("buckets", [1, 3, 7])
def test_ordered_position_equals_row_number(spark, buckets):
    rng = random.Random(buckets)
    rows = [(i, rng.choice([None, 0, 0, 1, 2, 5, -3]), rng.choice(["A", "B", None])) for i in range(300)]
    df = spark.createDataFrame(rows, "repo_id bigint, gain bigint, grp string")
    order = [F.col("gain").desc_nulls_last(), F.col("repo_id").asc()]
    mine = ordered_position(df, order, "pos", buckets=buckets)
    plain = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)))
    assert sorted(mine.collect()) == sorted(plain.collect())
    mine_g = ordered_position(df, order, "pos", group_cols=("grp",), buckets=buckets)
    plain_g = df.withColumn("pos", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
    assert sorted(mine_g.collect(), key=str) == sorted(plain_g.collect(), key=str)


def _metrics_rows(spark, rows):
    return spark.createDataFrame(
        rows, "repo_id bigint, primary_language string, owner string, stars_count bigint, full_name string"
    )


def test_exact_lower_median(spark):
    df = _metrics_rows(spark, [(i, "Python", "o", s, f"o/{i}") for i, s in enumerate([10, 20, 30, 100])])
    assert marts.median_stars_exact(df).first()["median_stars"] == 20


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0,), (15,), (30,), (None,)], "stars_count bigint")
    got = {r["bin"]: r["repo_count"] for r in reports.stars_histogram(df).collect()}
    assert got[1] == 1 and got[8] == 1 and got[15] == 1 and sum(got.values()) == 3 and len(got) == 15
    same = spark.createDataFrame([(7,), (7,)], "stars_count bigint")
    assert {r["bin"]: r["repo_count"] for r in reports.stars_histogram(same).collect()}[1] == 2


def test_metrics_and_trends_of_a_small_catalog(spark):
    """Two made-up original repositories, a fork and an archived one."""
    rows = [
        (11, "kelp", "jax", 9000, 1200, "2025-03-05", False, False),
        (12, "moss", "mlops", 450, 200, "2026-02-02", False, False),
        (13, "moss-copy", "mlops", 70, 2, "2026-02-10", True, False),
        (14, "old-fern", "nlp", 800, 90, "2020-01-01", False, True),
    ]
    raw = spark.createDataFrame(
        rows, "id bigint, name string, search_query string, stargazers_count bigint, forks_count bigint, "
        "created string, fork boolean, archived boolean"
    )
    texts = ("owner__type", "html_url", "description", "homepage", "license__name", "license__spdx_id", "load_id")
    raw = raw.withColumns(
        {name: F.lit(None).cast("string") for name in texts}
        | {name: F.lit(0).cast("long") for name in ("watchers_count", "open_issues_count", "size")}
        | {name: F.lit("2026-03-04 00:00:00").cast("timestamp_ntz") for name in ("pushed_at", "updated_at", "extracted_at")}
        | {
            "full_name": F.concat(F.lit("north/"), "name"), "owner__login": F.lit("north"), "language": F.lit("Rust"),
            "private": F.lit(False), "disabled": F.lit(False), "created_at": F.col("created").cast("timestamp_ntz"),
        }
    )
    growth = metrics.growth_metrics(metrics.stage_repositories(raw, AS_OF), AS_OF)
    got = {r["repo_id"]: (r["repo_age_days"], r["star_to_fork_ratio"], r["ai_category"]) for r in growth.collect()}
    assert got == {11: (365, 7.5, "Deep Learning Frameworks"), 12: (31, 2.25, "Infrastructure & Tools")}
    trends = marts.language_trends(growth).first()
    assert (trends["repo_count"], trends["total_stars"], trends["avg_stars"], trends["total_forks"]) == (2, 9450, 4725.0, 1400)
    assert (trends["avg_forks"], trends["avg_stars_per_day"], trends["avg_repo_age_days"]) == (700.0, 19.59, 198.0)
    assert trends["top_5_repos"] == ["north/kelp", "north/moss"] and trends["pct_of_total_stars"] == 100.0


def test_small_owner_counts_are_exact(spark):
    rows = spark.range(2000 * 20).selectExpr("cast(id div 20 as string) primary_language", "concat('owner', id) owner")
    counts = marts.approx_unique_owners(rows).select("approx_unique_owners").distinct().collect()
    assert [r[0] for r in counts] == [20]


def test_times_do_not_depend_on_the_session_zone(spark):
    texts = spark.createDataFrame([("2025-11-02T05:30:00Z",), ("2025-11-02T06:30:00Z",), ("bad",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [r[0] for r in texts.select(formats.utc_timestamp(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert found == [dt.datetime(2025, 11, 2, 5, 30), dt.datetime(2025, 11, 2, 6, 30), None]


def test_results_ignore_input_partitioning(spark):
    snaps = _snapshots(spark, GROWTH_CASES)
    one = sorted(hist.star_growth(snaps.repartition(1), AS_OF).collect())
    many = sorted(hist.star_growth(snaps.repartition(7, "snapshot_date"), AS_OF).collect())
    assert one == many
    ranked = [
        sorted(ordered_position(hist.star_growth(s, AS_OF), [F.col("current_stars").desc(), F.col("repo_id")],
                                "pos", buckets=4).collect())
        for s in (snaps.coalesce(1), snaps.repartition(5))
    ]
    assert ranked[0] == ranked[1]


def test_page_past_the_end_shows_the_last_page(spark):
    # 32 made-up trending rows: pages of 15 give 3 pages, the last holding 2 rows.
    rows = [(i, f"o/r{i}", 100 - i, 32 - i, i) for i in range(1, 33)]
    trending = spark.createDataFrame(
        rows, "repo_id bigint, full_name string, stars_count bigint, stars_gained_1d bigint, rank_by_velocity bigint"
    )
    page = reports.trending_page(trending, page=9, page_size=15).collect()
    assert [r["rank_by_velocity"] for r in page] == [31, 32]
    assert (page[0]["shown_page"], page[0]["total_items"], page[0]["total_pages"]) == (2, 32, 3)
    first = reports.trending_page(trending, page=0, page_size=15).collect()
    assert [r["rank_by_velocity"] for r in first] == list(range(1, 16))
