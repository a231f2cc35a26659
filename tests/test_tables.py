"""Published tables: versions, replaced days and runs that stop half-way. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from repotrend.operators import history as hist
from repotrend.operators import search
from repotrend.plans import jobs, refresh
from repotrend.sources import tables
from repotrend.sources.responses import ingestible_records
from repotrend.streaming import snapshots

DAILY = "snapshot_date date, n int"


def _day(number):
    return dt.date(2026, 3, number) if number else None


def _rows(df):
    return sorted(((r["snapshot_date"], r["n"]) for r in df.collect()), key=lambda row: row[1])


def test_days_are_replaced_one_by_one(spark, tmp_path):
    root, base = str(tmp_path / "daily"), str(tmp_path / "base")
    spark.createDataFrame([(_day(1), 1), (_day(2), 2), (None, 9)], DAILY).write.parquet(base)
    assert tables.read_days(spark, root) is None
    tables.register_parts(spark, root, base)
    assert _rows(tables.read_days(spark, root)) == [(_day(1), 1), (_day(2), 2), (None, 9)]
    tables.write_days(spark.createDataFrame([(_day(2), 20), (_day(3), 3), (None, 90)], DAILY), root)
    assert _rows(tables.read_days(spark, root)) == [(_day(1), 1), (_day(3), 3), (_day(2), 20), (None, 90)]
    tables.write_days(tables.read_days(spark, root).where("n = 20").selectExpr("snapshot_date", "n + 1 AS n"), root)
    assert _rows(tables.read_days(spark, root)) == [(_day(1), 1), (_day(3), 3), (_day(2), 21), (None, 90)]
    tables.write_days(spark.createDataFrame([(_day(4), 4)], DAILY), root, afresh=True)
    assert _rows(tables.read_days(spark, root)) == [(_day(4), 4)]


def test_written_parts_are_named_without_reading_them_back(spark, tmp_path, monkeypatch):
    root, days = str(tmp_path / "daily"), spark.createDataFrame([(_day(1), 1), (_day(1), 2), (None, 9)], DAILY)
    with monkeypatch.context() as patched:
        patched.setattr(type(days), "collect", lambda self: pytest.fail("rows were read back"))
        tables.write_days(days, root)
        tables.write_days(days.limit(0), root)
    assert _rows(tables.read_days(spark, root)) == [(_day(1), 1), (_day(1), 2), (None, 9)]


def test_publish_kinds(spark, tmp_path):
    root = str(tmp_path)
    first = spark.createDataFrame([(_day(1), 1), (_day(2), 2)], DAILY)
    second = spark.createDataFrame([(_day(2), 20)], DAILY)
    assert _rows(tables.publish(first, root, "staging", "days", "view")) == _rows(first)
    assert _rows(spark.table("staging_days")) == _rows(first)
    tables.publish(first, root, "marts", "whole")
    tables.publish(second, root, "marts", "whole")
    assert _rows(tables.read_current(spark, f"{root}/marts/whole")) == _rows(second)
    by_day = {"kind": "incremental", "partition_by": "snapshot_date"}
    assert _rows(tables.publish(first.limit(0), root, "marts", "daily", **by_day)) == []
    tables.publish(first, root, "marts", "daily", **by_day)
    assert _rows(tables.publish(second, root, "marts", "daily", **by_day)) == [(_day(1), 1), (_day(2), 20)]
    assert _rows(tables.publish(second, root, "marts", "daily", full_refresh=True, **by_day)) == [(_day(2), 20)]


def test_marts_keep_their_place(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    root = tables.lasting_root(spark, folder, "language_trends")
    jobs.language_trends(spark, folder)
    before = tables.current_version(spark, root)
    again = jobs.language_trends(spark, folder)
    assert tables.current_version(spark, root) != before
    assert tables.read_current(spark, root).count() == again.count() > 0


def _observed(spark, rows):
    at = [dt.datetime(2026, 3, day, hour) for _, _, day, hour in rows]
    return spark.createDataFrame(
        [(i, f"o/r{i}", stars, 0, "llm", "l", t, t) for (i, stars, _, _), t in zip(rows, at, strict=True)],
        snapshots.OBSERVATIONS_DDL,
    )


def _history(df):
    return sorted(map(str, df.select(*hist.BACKFILL_COLUMNS).collect()))


def test_repository_merged_later_has_its_earlier_days(spark, tmp_path):
    flags = "id bigint, fork boolean, archived boolean"
    first, second = _observed(spark, [(1, 10, 1, 2), (2, 5, 1, 2)]), _observed(spark, [(1, 12, 3, 2), (2, 9, 3, 2)])
    state = snapshots.SnapshotState(str(tmp_path))
    fold = snapshots.FoldBatch(state)
    fold(first, 0)
    early = spark.createDataFrame([(1, False, False)], flags)
    assert _history(snapshots.read_history(spark, state, early)) == _history(hist.backfill_star_history(first, early))
    fold(second, 1)
    late = spark.createDataFrame([(1, False, False), (2, False, False)], flags)
    expected = hist.backfill_star_history(first.unionByName(second), late)
    assert expected.count() == 4
    assert _history(snapshots.read_history(spark, state, late)) == _history(expected)


def test_stored_days_and_new_observations_are_grouped_at_once(spark, tmp_path, monkeypatch):
    state, written = snapshots.SnapshotState(str(tmp_path)), []
    fold = snapshots.FoldBatch(state)
    fold(_observed(spark, [(1, 10, 1, 2), (1, 11, 1, 3)]), 0)
    monkeypatch.setattr(snapshots, "write_days", lambda df, root: written.append(df) or tables.write_days(df, root))
    nameless = _observed(spark, [(1, 12, 1, 1), (None, 3, 1, 1), (None, 4, 1, 5)]).withColumn("full_name", F.lit(None).cast("string"))
    fold(nameless, 1)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(repo_id") == 1
    rows = {r["repo_id"]: r for r in tables.read_days(spark, state.days).collect()}
    assert (rows[1]["stars_count"], rows[1]["full_name"], rows[1]["name_at"].hour) == (11, "o/r1", 2)
    assert (rows[None]["stars_count"], rows[None]["full_name"]) == (4, None)


@pytest.mark.parametrize("commits", [0, 1])
def test_run_stopped_before_a_commit_loses_no_day(spark, tmp_path, monkeypatch, commits):
    raw = spark.createDataFrame([(1, False, False)], "id bigint, fork boolean, archived boolean")
    first, second = _observed(spark, [(1, 10, 1, 2), (1, 11, 2, 2)]), _observed(spark, [(1, 12, 2, 9)])
    state = snapshots.SnapshotState(str(tmp_path))
    fold = snapshots.FoldBatch(state)
    fold(first, 0)
    before = _history(snapshots.read_history(spark, state, raw))
    commit, done = tables._commit, []

    def stopping(*args):
        if len(done) == commits:
            raise RuntimeError("stopped")
        done.append(commit(*args))

    monkeypatch.setattr(tables, "_commit", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        fold(second, 1)
    monkeypatch.undo()
    assert _history(snapshots.read_history(spark, state, raw)) == before
    fold(second, 1)
    expected = hist.backfill_star_history(first.unionByName(second), raw)
    assert _history(snapshots.read_history(spark, state, raw)) == _history(expected)


def test_search_order_and_qualifiers(spark):
    t = dt.datetime
    hits = spark.createDataFrame(
        [("llm", 1, 50, 7, t(2026, 3, 1)), ("llm", 2, 40, 9, t(2026, 3, 1)), ("llm", 3, 30, None, t(2026, 3, 1)),
         ("llm", 1, 51, 1, t(2026, 3, 2))],
        "search_query string, id bigint, stargazers_count bigint, forks_count bigint, extracted_at timestamp_ntz",
    )

    def ids(**order):
        return [r["id"] for r in search.top_per_query(hits, **order).orderBy("position").collect()]

    assert ids() == [1, 2, 3]
    assert ids(sort="forks_count") == [2, 1, 3]
    assert ids(sort="forks_count", descending=False, n=2) == [1, 2]

    old, new = t(2023, 5, 1), t(2026, 5, 1)
    catalog = spark.createDataFrame(
        [(1, "llm-a", "Python", old, new), (2, "llm-b", "python", new, new), (3, "llm-c", "Rust", new, new),
         (4, "llm-d", "Python", new, old)],
        "id bigint, name string, language string, created_at timestamp_ntz, pushed_at timestamp_ntz",
    ).selectExpr("*", "'' AS description", "array('') AS topics", "500L AS stargazers_count", "'' AS search_query")
    terms = spark.createDataFrame([("llm",)], "term string")
    found = search.harvest(
        catalog, terms, language="PYTHON", created_after=dt.date(2024, 1, 1), pushed_after=dt.date(2026, 1, 1)
    )
    assert [(r["id"], r["search_query"]) for r in found.collect()] == [(2, "llm")]


def test_refresh_of_chosen_terms_starts_the_history_afresh(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    clock = jobs.run_clock(spark, folder)
    warehouse = refresh.Warehouse(str(tmp_path))
    refresh.initialise(
        spark, warehouse, tables.table_path(folder, "repositories"), tables.table_path(folder, "star_snapshots")
    )
    responses = tables.read_table(spark, folder, "api_responses")
    term = ingestible_records(responses).first()["search_query"]
    terms = spark.createDataFrame([(term, 3)], "term string, max_repos int")
    refresh.refresh(spark, responses, warehouse, clock.as_of, clock.now, False, terms, full_refresh=True)
    merged = tables.read_current(spark, warehouse.hits)
    assert 0 < merged.count() <= 3 and {r["search_query"] for r in merged.collect()} == {term}
    assert [r[0] for r in refresh.read_history(spark, warehouse).select("snapshot_date").distinct().collect()] == [clock.as_of]
