"""Day-by-day runs agree with the one-job backfill, and reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from repotrend.functions.schemas import HISTORY_COLUMNS
from repotrend.operators import history as hist
from repotrend.operators.merge import merge_snapshots
from repotrend.plans import jobs, refresh
from repotrend.sources.tables import read_current, read_table, table_path

HISTORY_NAMES = [n for n, _ in HISTORY_COLUMNS]


def test_daily_runs_replay_the_backfill(spark):
    # Made-up observations: three repositories over ten days with gaps of 1 to 5 days.
    t = dt.datetime
    seen = {1: [1, 2, 3, 5, 9, 10], 2: [2, 6, 7, 8], 3: [1, 4, 8]}
    rows = [
        (repo, f"o/r{repo}", repo * 100 + day * day, 0, "llm", f"l{day}", t(2026, 3, day, 2), t(2026, 3, day, 3))
        for repo, days in seen.items() for day in days
    ]
    obs = spark.createDataFrame(
        rows,
        "repo_id bigint, full_name string, stars_count bigint, forks_count bigint, search_query string, "
        "load_id string, extracted_at timestamp_ntz, landed_at timestamp_ntz",
    )
    raw = spark.createDataFrame([(r, False, False) for r in seen], "id bigint, fork boolean, archived boolean")

    history = hist.evolve_history(spark.createDataFrame(
        [], "repo_id bigint, full_name string, stars_count bigint, snapshot_date date, extracted_at timestamp_ntz"
    ))
    for day in range(1, 11):
        as_of = dt.date(2026, 3, day)
        today = obs.filter(F.to_date("extracted_at") == F.lit(as_of))
        batch = hist.daily_snapshot(today, history, as_of, dt.datetime.combine(as_of, dt.time(12)))
        history = spark.createDataFrame(merge_snapshots(history, batch, as_of).collect(), history.schema)

    replayed = sorted(tuple(r) for r in history.drop("snapshot_time").collect())
    backfilled = sorted(
        tuple(r) for r in hist.backfill_star_history(obs, raw).select(
            *[c for c in HISTORY_NAMES if c != "snapshot_time"]
        ).collect()
    )
    assert replayed == backfilled


def test_same_day_rerun_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    clock = jobs.run_clock(spark, folder)
    warehouse = refresh.Warehouse(tempfile.mkdtemp(prefix="refresh-"))
    refresh.initialise(
        spark, warehouse, table_path(folder, "repositories"), table_path(folder, "star_snapshots")
    )
    responses = read_table(spark, folder, "api_responses")

    first = refresh.refresh(spark, responses, warehouse, clock.as_of, clock.now).collect()
    raw_once = sorted(map(str, refresh.read_repositories(spark, warehouse).collect()))
    history_once = sorted(map(str, refresh.read_history(spark, warehouse).collect()))
    trending_once = sorted(map(str, read_current(spark, warehouse.mart("trending_repos")).collect()))

    second = refresh.refresh(spark, responses, warehouse, clock.as_of, clock.now).collect()
    assert first == second
    assert sorted(map(str, refresh.read_repositories(spark, warehouse).collect())) == raw_once
    assert sorted(map(str, refresh.read_history(spark, warehouse).collect())) == history_once
    assert sorted(map(str, read_current(spark, warehouse.mart("trending_repos")).collect())) == trending_once
