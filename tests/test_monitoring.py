"""The star forecast, unusual landing days and the listing of unneeded files, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from repotrend.operators import forecast, volumes
from repotrend.plans import jobs
from repotrend.sources import expiry, tables

D = dt.date
HISTORY = "repo_id long, stars_count long, snapshot_date date, extracted_at timestamp_ntz"


def _history(spark, counts: dict[dt.date, int | None], repo: int = 1):
    at = dt.datetime(2026, 3, 1)
    return spark.createDataFrame([(repo, n, day, at) for day, n in counts.items()], HISTORY)


def _days(last: dt.date, counts: list[int]) -> dict:
    return {last - dt.timedelta(days=len(counts) - 1 - k): n for k, n in enumerate(counts)}


def test_forecast_follows_the_pace_without_its_extremes(spark):
    today = D(2026, 3, 20)
    surge = _days(today, [100, 102, 104, 604, 606, 607, 609])  # steps 2, 2, 500, 2, 1, 2
    found = forecast.star_forecast(_history(spark, surge), today, past_weeks=0).collect()
    assert [tuple(r) for r in found] == [(today, 1, 609, 609 + 7 * 2.0, 609, None)]
    later = {**surge, today + dt.timedelta(days=1): 9000, today + dt.timedelta(days=7): 630}
    again = forecast.star_forecast(_history(spark, later), today, past_weeks=0).collect()
    assert [tuple(r) for r in again] == [(today, 1, 609, 623.0, 609, 630)]


def test_forecast_of_short_stale_and_shrinking_histories(spark):
    today = D(2026, 3, 20)
    two = forecast.star_forecast(_history(spark, {today - dt.timedelta(days=3): 7, today: None}), today, 0).collect()
    assert [(r["last_stars"], r["forecast_stars"], r["naive_stars"]) for r in two] == [(7, 7.0, 7)]
    assert forecast.star_forecast(_history(spark, {today - dt.timedelta(days=4): 7}), today, 0).count() == 0
    shrinking = forecast.star_forecast(_history(spark, _days(today, [90, 70, 50, 30, 10])), today, 0).collect()
    assert [r["forecast_stars"] for r in shrinking] == [0.0]
    assert forecast.star_forecast(_history(spark, {}), today).count() == 0


def test_forecast_beats_repeating_the_last_week(spark, small):
    known = [r for r in jobs.star_forecast(spark, small).collect() if r["actual_stars"]]
    ours, naive = (sum(abs(r[name] - r["actual_stars"]) / r["actual_stars"] for r in known) for name in ("forecast_stars", "naive_stars"))
    assert len(known) >= 100 and ours < naive


def test_exactly_three_deviations_are_no_anomaly(spark):
    first = D(2026, 3, 1)
    before = [4, 6] * 7  # mean 5, deviation 1
    for value, odd in ((8, False), (9, True), (2, False), (1, True)):
        rows = [(first + dt.timedelta(days=k), n) for k, n in enumerate([*before, value])]
        found = volumes.unusual_days(spark.createDataFrame(rows, "day date, n long")).orderBy("day").collect()
        assert all(r["expected"] is r["deviation"] is r["is_anomaly"] is None for r in found[:14])
        assert tuple(found[14])[2:] == (value, 5.0, 1.0, odd)


def test_silent_days_count_zero(spark):
    rows = [(D(2026, 3, 1), 0), (D(2026, 3, 20), 1), (None, 5)]
    found = volumes.unusual_days(spark.createDataFrame(rows, "day date, n long")).orderBy("day").collect()
    assert [r["value"] for r in found] == [0] * 19 + [1]
    assert [r["is_anomaly"] for r in found] == [None] * 14 + [False] * 5 + [True]
    assert volumes.unusual_days(spark.createDataFrame([], "day date, n long")).count() == 0


def _listed(spark, root: str, before: dt.datetime, **options) -> set:
    return {(r["kind"], os.path.relpath(r["folder"], root)) for r in expiry.expired_files(spark, root, before, **options).collect()}


def test_only_unneeded_files_are_listed(spark):
    root = tempfile.mkdtemp(prefix="expiry-")
    old, start = spark.range(3), dt.datetime.now(dt.timezone.utc)
    first = tables.write_version(old, root + "/t")
    second = tables.write_version(old, root + "/t")
    old.write.parquet(root + "/t/v=failed")  # a write that was never made current
    old.write.parquet(root + "/someone-elses")
    days = spark.createDataFrame([(1, D(2026, 3, 1)), (2, D(2026, 3, 2))], "n int, day date")
    tables.write_days(days, root + "/d", "day")
    tables.write_days(days.where("n = 1"), root + "/d", "day")
    run = f"{root}/words-20260301T000000-0123456789ab"
    old.write.parquet(run + "/words")
    tables.write_version(old, run + "/t")
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=1)

    replaced = {("version", os.path.relpath(first, root)), ("version", "t/v=failed")}
    listed = _listed(spark, root, now)
    assert replaced | {("run", os.path.basename(run))} <= listed
    (day,) = listed - replaced - {("run", os.path.basename(run))}
    assert day[0] == "version" and day[1].startswith("d/v=") and day[1].endswith("day=2026-03-01")
    assert _listed(spark, root, now, in_use=[run]) == listed - {("run", os.path.basename(run))}
    assert _listed(spark, root, start) == set()
    tables.register_version(spark, root + "/u", run + "/words")
    tables.write_version(old, root + "/u")
    tables.register_version(spark, root + "/u", run + "/words")  # a table in use refers to the run's files
    kept = expiry.expired_files(spark, root, now + dt.timedelta(minutes=1)).where("kind = 'run'").collect()
    assert [r["files"] for r in kept] == [len(spark.read.parquet(run + "/t/v=*").inputFiles())]
    assert tables.current_version(spark, root + "/t") == second


def test_checkpoints_of_other_sessions_are_listed_by_folder(spark):
    root = tempfile.mkdtemp(prefix="expiry-")
    other = "01234567-89ab-cdef-0123-456789abcdef"
    for name in ("rdd-3/part-00000", "rdd-3/part-00001", "rdd-12/part-00000"):
        path = os.path.join(root, other, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as file:
            file.write(b"made up for the test")
    now = dt.datetime.now(dt.timezone.utc) + dt.timedelta(seconds=1)
    found = expiry.expired_files(spark, root, now).orderBy("files").collect()
    assert [(r["kind"], os.path.relpath(r["folder"], root), r["files"]) for r in found] == [
        ("checkpoint", other + "/rdd-12", 1), ("checkpoint", other + "/rdd-3", 2),
    ]
    assert expiry.expired_files(spark, root, now - dt.timedelta(hours=1)).count() == 0
