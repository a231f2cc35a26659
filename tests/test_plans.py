"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from repotrend.functions.schemas import SEARCH_PAGE
from repotrend.plans import jobs
from repotrend.sources import responses

PYTHON_EVAL = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "trending_plan", "star_growth", "backfill_star_history", "language_trends", "upsert_repositories",
    "ingest_search_responses", "match_terms", "harvest", "valid_pages", "repo_contributors",
])
def test_no_python_in_the_plan(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert not any(p in plan for p in PYTHON_EVAL), name


def test_growth_scan_reads_only_lookup_days(spark, small):
    plan = _plan(jobs.star_growth(spark, small))
    assert "In(snapshot_date" in plan


def test_ranked_rows_are_read_from_a_checkpoint(spark, small):
    df = jobs.trending_plan(spark, small)
    lineage = df._jdf.queryExecution().toString()
    assert "LogicalRDD" in lineage  # ranked rows come from a checkpoint, not a second run of the input


def test_top_k_per_group_is_limited_before_the_shuffle(spark, small):
    plan = _plan(jobs.top_repos_per_language(spark, small))
    assert plan.count("WindowGroupLimit") >= 1
    plan = _plan(jobs.top_per_query(spark, small))
    assert plan.count("WindowGroupLimit") >= 1


def test_backfill_reduces_before_the_join(spark, small):
    plan = jobs.backfill_star_history(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join LeftSemi")
    assert join_at >= 0 and plan.find("Aggregate", join_at) > join_at


@pytest.mark.parametrize("name", ["match_terms", "harvest", "search_term_review"])
def test_terms_are_matched_by_equality(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_surges_need_no_join_of_the_history(spark, small):
    plan = jobs.star_surges(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # with the tracked repositories


def test_trending_table_is_joined_once(spark, small):
    plan = jobs.trending_plan(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "star_snapshots" not in plan and "Aggregate" not in plan.split("LogicalRDD")[0].replace("Aggregate [_part", "")


@pytest.mark.parametrize("name", ["replay_trending", "qualified_search"])
def test_pages_and_answers_are_cut_before_the_shuffle(spark, small, name):
    plan = _plan(getattr(jobs, name)(spark, small))
    assert plan.count("WindowGroupLimit") >= 2 and "CartesianProduct" not in plan and "NestedLoop" not in plan


def _pages(spark, bodies):
    """One search load per body."""
    rows = [(str(i), "search", "llm", 1, 200, body) for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "load_id string, endpoint string, search_query string, page int, status int, body string")
    return pages.withColumn("extracted_at", F.lit("2026-07-31").cast("timestamp_ntz"))


@pytest.mark.parametrize("name, passes", [("valid_pages", 1), ("ingestible_records", 2)])
def test_a_page_is_parsed_once_where_it_is_read(spark, name, passes):
    plan = getattr(responses, name)(_pages(spark, ["{}", "{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == passes
    counting = plan[plan.rfind("from_json("):]
    assert "Join" not in counting  # the bodies of failed loads are told apart by their counts, not shuffled


def test_items_are_counted_as_they_are_read(spark):
    # made-up page, then the same page cut short at every letter and with fields of the wrong type
    page = '{"total_count": 2, "items": [{"id": 1, "name": "a", "topics": ["x"], "size": 3}, {"id": 2, "owner": {"login": "b"}}]}'
    wrong = [("1,", '"q",'), ("3}", '"q"}'), ('["x"]', "5"), ('{"login": "b"}', "7"), ("2,", '"q",'), ('[{"id"', '[null, {"id"')]
    pages = _pages(spark, [page[:n] for n in range(len(page) + 1)] + [page.replace(a, b, 1) for a, b in wrong])
    read = pages.select("load_id", F.size(F.from_json("body", SEARCH_PAGE)["items"]).alias("n")).where("n > 0").collect()
    counted = responses.valid_pages(pages).select("load_id", "item_count").collect()
    assert len(read) >= 6 and sorted(map(tuple, counted)) == sorted(map(tuple, read))
