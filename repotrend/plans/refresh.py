"""The scheduled refresh runs: ingest, merge, snapshot, rebuild marts, check, summarise.

A run keeps its state in a warehouse folder:

* ``raw/repositories`` -- kept in buckets by id; a run replaces only the buckets
  its hits fall into, and switches over only after the write succeeded;
* ``history/star_history`` -- one row per repository and day; a run replaces only
  its own day;
* ``marts/*`` and ``checks/*`` -- versioned, replaced on every run.

Every step is a pure function of the previous steps' committed output, so a run
that fails part-way can simply be started again, and rerunning a finished day
reproduces the same tables: the raw merge is idempotent and the day's snapshot
compares against history strictly before that day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import date_lit
from repotrend.functions.schemas import HISTORY_COLUMNS
from repotrend.operators import history as hist
from repotrend.operators import marts, metrics, quality, reports
from repotrend.operators.merge import merge_day, upsert_into
from repotrend.sources import responses as resp
from repotrend.sources.tables import (
    BUCKET,
    BUCKETS,
    read_buckets,
    read_days,
    register_parts,
    write_days,
    write_version,
)

HISTORY_ORDER = [name for name, _ in HISTORY_COLUMNS]


@dataclass(frozen=True)
class Warehouse:
    """Locations of a refresh run's tables under one root folder."""

    root: str
    buckets: int = BUCKETS

    @property
    def raw(self) -> str:
        return f"{self.root}/raw/repositories"

    @property
    def hits(self) -> str:
        return f"{self.root}/raw/hits"

    @property
    def history(self) -> str:
        return f"{self.root}/history/star_history"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def check(self, name: str) -> str:
        return f"{self.root}/checks/{name}"


def initialise(spark: SparkSession, warehouse: Warehouse, raw_path: str, history_path: str) -> None:
    """Start a new warehouse from an existing raw table and star history (any schema version).

    Both Parquet tables are used where they lie and never changed. A warehouse
    that has tables keeps them.
    """
    if read_buckets(spark, warehouse.raw, buckets=warehouse.buckets) is None:
        register_parts(spark, warehouse.raw, raw_path)
    if read_days(spark, warehouse.history) is None:
        register_parts(spark, warehouse.history, history_path)


def read_repositories(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The raw table as it is now; later runs do not change what this reads."""
    return read_buckets(spark, warehouse.raw, buckets=warehouse.buckets).drop(BUCKET)


def read_history(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    return hist.evolve_history(read_days(spark, warehouse.history)).select(*HISTORY_ORDER)


def snapshot_day(
    spark: SparkSession, warehouse: Warehouse, metrics_df: DataFrame, as_of: dt.date, now: dt.datetime,
    afresh: bool = False,
) -> None:
    """Merge the day's snapshot into the history, replacing only ``as_of``; ``afresh`` drops all other days."""
    history = read_history(spark, warehouse)
    history = history.limit(0) if afresh else history
    batch = hist.daily_snapshot(metrics_df, history, as_of, now)
    day_rows = history.filter(F.col("snapshot_date") == date_lit(as_of))
    write_days(merge_day(day_rows, batch).select(*HISTORY_ORDER), warehouse.history, afresh=afresh)


def refresh(
    spark: SparkSession,
    responses: DataFrame,
    warehouse: Warehouse,
    as_of: dt.date,
    now: dt.datetime,
    run_checks: bool = True,
    terms: DataFrame | None = None,
    full_refresh: bool = False,
    records: DataFrame | None = None,
) -> DataFrame:
    """One run; returns the run summary over the staged raw table.

    By default every valid search page of ``responses`` is merged into the raw
    table.  With ``terms`` (``term``, ``max_repos``) only hits of those terms
    are, each term up to its own limit; ``records`` are merged instead of
    either if the caller has chosen them.  ``full_refresh`` starts the star
    history afresh with this run's day.
    """
    write_version(resp.failed_loads(responses), warehouse.check("failed_loads"))

    if records is None:
        records = resp.ingestible_records(responses) if terms is None else weekly_hits(responses, terms)
    hits = spark.read.parquet(write_version(records, warehouse.hits))
    raw = upsert_into(warehouse.raw, hits, warehouse.buckets)
    staged = metrics.stage_repositories(raw, as_of)
    growth_input = metrics.growth_metrics(staged, as_of)

    snapshot_day(spark, warehouse, growth_input, as_of, now, afresh=full_refresh)
    history = read_history(spark, warehouse)

    write_version(metrics.dim_repositories(growth_input, now), warehouse.mart("dim_repositories"))
    write_version(marts.language_trends(growth_input), warehouse.mart("language_trends"))
    growth = spark.read.parquet(write_version(hist.star_growth(history, as_of), warehouse.mart("star_growth")))
    write_version(marts.trending_repos(growth_input, growth), warehouse.mart("trending_repos"))

    if run_checks:
        report = quality.quality_report(raw, staged, history, growth, now)
        write_version(report, warehouse.check("quality_report"))

    return reports.run_summary(staged)


def weekly_hits(responses: DataFrame, terms: DataFrame) -> DataFrame:
    """The weekly run's input: hits of every listed term, each term capped at its own limit.

    Per term, a repository's latest hit counts, and the term keeps its
    ``max_repos`` most-starred repositories (ties by id).
    """
    records = resp.ingestible_records(responses)
    caps = terms.select(F.col("term").alias("search_query"), F.col("max_repos"))
    largest = terms.agg(F.max("max_repos")).first()[0] or 0
    latest = records.groupBy("search_query", "id").agg(
        F.max_by(F.struct(*records.columns), F.struct("extracted_at", "load_id")).alias("r")
    ).select("r.*")
    w = Window.partitionBy("search_query").orderBy(F.col("stargazers_count").desc_nulls_last(), F.col("id").asc())
    ranked = latest.join(caps, "search_query", "inner").withColumn("_rn", F.row_number().over(w))
    # The fixed bound lets every task drop a common term's surplus before the shuffle.
    return ranked.filter((F.col("_rn") <= largest) & (F.col("_rn") <= F.col("max_repos"))).select(*records.columns)


def refresh_terms(
    spark: SparkSession, responses: DataFrame, terms: DataFrame, warehouse: Warehouse, as_of: dt.date, now: dt.datetime,
) -> DataFrame:
    """One run for the listed ``terms`` (``term``, ``max_repos``), reported term by term.

    Of every search request for a term, exactly as typed, the first
    ``max_repos`` items count. They are merged, and history, marts and checks
    follow as in ``refresh``; every mart is rebuilt, the history is kept. A term
    without responses is reported with zeros.
    """
    before = read_repositories(spark, warehouse).select("id", F.lit(True).alias("known"))
    counted = resp.first_records(responses, terms.select(F.col("term").alias("search_query"), "max_repos"))
    counted = spark.read.parquet(write_version(counted, f"{warehouse.root}/raw/term_hits"))
    refresh(spark, responses, warehouse, as_of, now, records=counted)
    by_id = counted.groupBy("search_query", "id").agg(F.count("*").alias("hits")).join(before, "id", "left")
    found = by_id.groupBy("search_query").agg(
        F.sum("hits").alias("hits"), F.count("*").alias("repositories"), F.count_if(F.col("known").isNull()).alias("new_repositories")
    )
    requests = counted.select("search_query", "load_id").distinct().groupBy("search_query").agg(F.count("*").alias("requests"))
    numbers = ["requests", "hits", "repositories", "new_repositories"]
    report = found.join(requests, "search_query").withColumnRenamed("search_query", "term")
    return terms.select("term").join(report, "term", "left").fillna(0, numbers).select("term", *numbers)
