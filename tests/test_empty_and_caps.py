"""Empty inputs give empty (or zero) results, and the weekly run keeps each term's cap."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from repotrend.operators import history as hist
from repotrend.operators import marts, metrics, reports
from repotrend.plans import refresh
from repotrend.sources.tables import read_table

AS_OF = dt.date(2026, 7, 31)


def test_empty_inputs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    raw = read_table(spark, folder, "repositories").limit(0)
    history = read_table(spark, folder, "star_snapshots").limit(0)
    growth_input = metrics.growth_metrics(metrics.stage_repositories(raw, AS_OF), AS_OF)
    growth = hist.star_growth(history, AS_OF)
    assert growth.count() == 0
    assert marts.trending_repos(growth_input, growth).count() == 0
    assert marts.language_trends(growth_input).count() == 0
    dim = metrics.dim_repositories(growth_input, dt.datetime(2026, 7, 31, 12))
    totals = reports.raw_totals(raw).first()
    assert (totals["total_repos"], totals["total_stars"], totals["total_forks"]) == (0, 0, 0)
    histogram = reports.stars_histogram(dim).collect()
    assert len(histogram) == 15 and all(r["repo_count"] == 0 for r in histogram)
    facets = reports.filter_facets(dim).first()
    assert facets["languages"] == [] and facets["max_stars"] is None
    assert reports.most_starred(dim).count() == 0


def test_weekly_hits_respect_each_terms_cap(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    terms = read_table(spark, folder, "search_terms")
    hits = refresh.weekly_hits(read_table(spark, folder, "api_responses"), terms)
    per_term = hits.groupBy("search_query").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")
    ).join(terms.select(F.col("term").alias("search_query"), "max_repos"), "search_query")
    for row in per_term.collect():
        assert row["n"] == row["ids"] <= row["max_repos"]
    assert hits.join(terms.select(F.col("term").alias("search_query")), "search_query", "left_anti").count() == 0
