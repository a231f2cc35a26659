"""Surges, the weekly timeline, the review of search terms and the models, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
import time

from repotrend.operators import search, trends
from repotrend.operators.merge import upsert_into
from repotrend.plans import jobs, models
from repotrend.sources import tables

D = dt.date


def _history(spark, counts: dict):
    rows, before = [], None
    for day in sorted(counts):
        near = before is not None and (day - before).days <= 3
        previous = (counts[before], before, (day - before).days, counts[day] - counts[before]) if near else (None,) * 4
        rows.append((1, "o/r", counts[day], day, None, *previous))
        before = day
    return spark.createDataFrame(rows, "repo_id long, full_name string, stars_count long, snapshot_date date, extracted_at timestamp_ntz, "
                                       "previous_stars long, previous_date date, days_since_last_snapshot long, stars_gained_1d long")


def test_surge_baseline_is_the_nearest_day_a_week_before_the_previous_snapshot(spark):
    # previous snapshot on the 10th, so the 3rd is sought: the 2nd and the 4th are equally near and the later counts
    counts = {D(2026, 3, 1): 100, D(2026, 3, 2): 100, D(2026, 3, 4): 90, D(2026, 3, 10): 110, D(2026, 3, 12): 131}
    found = trends.star_surges(_history(spark, counts)).collect()
    assert [(r["snapshot_date"].day, r["stars_gained_1d"], r["week_gain"], r["excess"]) for r in found] == [(12, 21, 20, 1)]
    assert trends.star_surges(_history(spark, {**counts, D(2026, 3, 12): 130})).count() == 0
    falling = trends.star_surges(_history(spark, {**counts, D(2026, 3, 4): 200, D(2026, 3, 12): 111})).collect()
    assert [(r["week_gain"], r["excess"]) for r in falling] == [(-90, 1)]
    assert trends.star_surges(_history(spark, {D(2026, 3, 1): 1, D(2026, 3, 12): 5, D(2026, 3, 13): 50})).count() == 0


def test_weeks_without_news_repeat_the_totals(spark):
    counts = {D(2026, 3, 4): 10, D(2026, 3, 25): 17, D(2026, 3, 27): 16}  # weeks of March 2 and March 23
    kinds = spark.createDataFrame([(1, None, "RAG"), (2, "Go", "RAG")], "repo_id long, primary_language string, ai_category string")
    found = trends.growth_timeline(_history(spark, counts), kinds, D(2026, 4, 1)).orderBy("week_start").collect()
    assert [tuple(r) for r in found] == [
        (D(2026, 3, 9), "category", "RAG", 1, 0, 10), (D(2026, 3, 16), "category", "RAG", 1, 0, 10),
        (D(2026, 3, 23), "category", "RAG", 1, 6, 16), (D(2026, 3, 30), "category", "RAG", 1, 0, 16),
    ]


def test_terms_of_any_length_match_as_substrings(spark):
    repos = [(1, "LLM-kit", None, ["ai"]), (2, "x", "a long text about RAG", []), (3, "\U0001F600ab", None, None), (4, None, None, None), (5, "aa", "bb", ["cc"])]
    catalog = spark.createDataFrame(repos, "id long, name string, description string, topics array<string>")
    terms = ["llm", "r", "RA", "g", "", "text about", "\U0001F600A", "aabb", "zz", "b\nc"]
    found = search.match_terms(catalog, spark.createDataFrame([(t,) for t in terms], "term string"))
    exact = {(t, i) for t in terms for i, name, text, topics in repos for s in [name, text, *(topics or [])] if s is not None and t.lower() in s.lower()}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(set(got)) and set(got) == exact


def _long_catalog(spark):
    """Repositories whose descriptions have 40,000 letters and end in the only word that matches."""
    text = "concat(repeat('abcdefghij', 4000), ' needle', id)"
    return spark.range(1, 5).coalesce(1).selectExpr("id", "'x' as name", f"{text} as description", "array('') as topics", "id * 1000 as stargazers_count", "'' as search_query")


def test_the_time_to_match_grows_with_the_length_of_a_text_not_its_square(spark):
    terms = spark.createDataFrame([("Needle",), ("needle3",), ("ne",), ("none",)], "term string")
    start = time.monotonic()
    found = {tuple(r) for r in search.match_terms(_long_catalog(spark), terms).collect()}
    assert found == {(term, k) for term in ("Needle", "ne") for k in range(1, 5)} | {("needle3", 3)}
    assert time.monotonic() - start < 30


def test_a_harvest_finds_words_at_the_end_of_long_texts_in_time(spark):
    start = time.monotonic()
    found = search.harvest(_long_catalog(spark), spark.createDataFrame([("needle",)], "term string"), max_repos_per_query=2)
    assert sorted(r["id"] for r in found.collect()) == [3, 4]
    assert time.monotonic() - start < 30


def test_a_small_batch_rewrites_its_own_bucket_only(spark):
    base = tempfile.mkdtemp(prefix="buckets-")
    schema = "id long, n int, extracted_at timestamp_ntz, search_query string"
    at = dt.datetime(2026, 3, 5)
    spark.createDataFrame([(k, 0, at, "a") for k in range(200)], schema).write.parquet(base + "/start")
    tables.register_parts(spark, base + "/t", base + "/start")
    every = upsert_into(base + "/t", spark.createDataFrame([(k, 1, at, "a") for k in range(200)], schema), buckets=8)
    before = set(every.inputFiles())
    after = upsert_into(base + "/t", spark.createDataFrame([(7, 2, at, "b")], schema), buckets=8)
    assert len(before - set(after.inputFiles())) == 1
    assert {r["id"]: r["n"] for r in after.collect()} == {k: 2 if k == 7 else 1 for k in range(200)}
    same = upsert_into(base + "/t", spark.createDataFrame([], schema), buckets=8)
    assert set(same.inputFiles()) == set(after.inputFiles())


def test_another_session_finds_every_model_by_name(spark, small):
    root = tempfile.mkdtemp(prefix="models-")
    paths = [tables.table_path(small, name) for name in ("repositories", "star_snapshots")]
    first = models.build_models(spark, root, *paths, jobs.AS_OF, dt.datetime(2026, 7, 31, 12)).collect()
    other = spark.newSession()
    assert sorted(models.list_models(other, root).collect()) == sorted(first)
    assert models.read_model(other, root, "stage_repositories").count() == spark.read.parquet(paths[0]).count()
    assert sorted(models.build_models(other, root, *paths, jobs.AS_OF, dt.datetime(2026, 7, 31, 12)).collect()) == sorted(first)
