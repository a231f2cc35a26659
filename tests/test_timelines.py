"""Names, milestones, past trending pages and the comparison of histories, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from repotrend.operators import search, timelines

D = dt.date
REPOS = "id long, full_name string, created_at timestamp_ntz, fork boolean, archived boolean"


def _at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour)


def _history(spark, counts: dict):
    rows = [(repo, D(2026, 3, day), _at(day), stars) for repo, days in counts.items() for day, stars in days.items()]
    return spark.createDataFrame(rows, "repo_id long, snapshot_date date, extracted_at timestamp_ntz, stars_count long")


def _repos(spark, *ids: int):
    return spark.createDataFrame([(k, f"o/{k}", _at(1), False, False) for k in ids], REPOS)


def test_names_are_followed_through_renames_and_transfers(spark):
    seen = [
        (_at(1), _at(1), "a/x"), (_at(1, 5), _at(1), "A/X"), (_at(2), _at(2), None), (_at(4), _at(4), "a/X"),
        (_at(5), _at(5), "a/y"), (_at(5), _at(6), "b/y"),  # landed later, so it replaces the one before
        (_at(6), _at(6), "b/z"), (_at(6, 1), _at(6), "b/y"), (_at(6, 2), _at(6), "b/y "), (_at(7), _at(7), "plain"),
    ]
    log = spark.createDataFrame([(1, *row) for row in seen + seen[:3]], "repo_id long, extracted_at timestamp_ntz, landed_at timestamp_ntz, full_name string")
    found = [tuple(r)[1:] for r in timelines.name_history(log).orderBy("period").collect()]
    assert found == [
        (1, "a/X", _at(1), _at(5), None), (2, "b/y", _at(5), _at(6), "transferred"), (3, "b/z", _at(6), _at(6, 1), "renamed"),
        (4, "b/y", _at(6, 1), _at(6, 2), "renamed"), (5, "b/y ", _at(6, 2), _at(7), "renamed"), (6, "plain", _at(7), None, "transferred"),
    ]
    assert timelines.name_history(log.limit(0)).count() == 0


def test_names_are_shuffled_once_by_day_and_once_by_repository(spark):
    log = spark.createDataFrame(
        [(None, "a/x", _at(1), _at(1)), (None, "a/y", _at(2), _at(2)), (None, "a/y", _at(2), _at(2)), (None, None, _at(3), _at(3))],
        "repo_id bigint, full_name string, extracted_at timestamp_ntz, landed_at timestamp_ntz",
    )
    found = timelines.name_history(log)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert [tuple(r) for r in found.orderBy("period").collect()] == [
        (None, 1, "a/x", _at(1), _at(2), None), (None, 2, "a/y", _at(2), None, "renamed"),
    ]


def test_a_jump_reaches_every_tier_between_and_a_return_none(spark):
    history = _history(spark, {1: {1: 600, 2: 400, 3: 5000, 5: 900, 6: 7000}, 2: {1: 10, 9: 500}, 3: {1: 1, 2: 900}})
    found = timelines.star_milestones(history, _repos(spark, 1, 2)).orderBy("repo_id", "threshold").collect()
    assert [(r["repo_id"], r["threshold"], r["reached_on"].day, r["last_below"].day, r["repo_age_days"]) for r in found] == [
        (1, 1000, 3, 2, 2), (1, 5000, 3, 2, 2), (2, 500, 9, 1, 8),
    ]


def test_a_run_without_the_repository_ends_its_stay_on_the_page(spark):
    history = _history(spark, {1: {1: 10, 2: 20, 4: 30, 5: 31, 6: 50}, 2: {1: 10, 2: 11, 4: 12, 5: 20, 6: 21}})
    found = timelines.replay_trending(history, _repos(spark, 1, 2), size=1).orderBy("snapshot_date").collect()
    assert [(r["snapshot_date"].day, r["repo_id"], r["stars_gained_1d"], r["runs_in_a_row"]) for r in found] == [
        (2, 1, 10, 1), (4, 1, 10, 2), (5, 2, 8, 1), (6, 1, 19, 1),
    ]


def test_every_difference_between_histories_has_its_reason(spark):
    deployed = _history(spark, {1: {1: 5, 2: 6, 3: 7, 9: 1}, 2: {1: 5}})
    rebuilt = _history(spark, {1: {1: 5, 2: 8, 4: 9}})
    found = timelines.reconcile_history(deployed, rebuilt, _repos(spark, 1), D(2026, 3, 8)).collect()
    assert sorted((r["repo_id"], r["snapshot_date"].day, r["finding"]) for r in found) == [
        (1, 2, "different count"), (1, 3, "not observed"), (1, 4, "not deployed"), (2, 1, "not eligible"),
    ]


def test_answers_put_missing_values_last_both_ways(spark):
    rows = [(1, 200, 5, _at(1)), (2, 300, None, _at(2, 1)), (3, 300, 5, None), (4, 50, 9, _at(9))]
    catalog = spark.createDataFrame(
        [(k, "llm", None, None, *row) for k, *row in rows],
        "id long, name string, description string, topics array<string>, stargazers_count long, forks_count long, updated_at timestamp_ntz",
    )
    found = search.qualified_search(catalog, spark.createDataFrame([("LLM",), ("zz",)], "term string"), most=2).orderBy("position").collect()
    answers = {}
    for r in found:
        answers.setdefault((r["sort_by"], r["sort_order"]), []).append(r["id"])
    assert answers == {
        ("stars", "desc"): [2, 3], ("stars", "asc"): [1, 2], ("forks", "desc"): [1, 3], ("forks", "asc"): [1, 3],
        ("updated", "desc"): [2, 1], ("updated", "asc"): [1, 2],
    }
