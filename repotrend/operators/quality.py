"""Data-quality checks and the pipeline health report.

Row-level checks return the offending rows, so an empty result means the check
passed.  The report runs every declared check, each table in one aggregate pass
(``count_if`` per check), and records failures as warnings: a failed check never
stops a run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repotrend.functions.formats import ntz


def check_not_null(df: DataFrame, columns: Sequence[str], report: Sequence[str]) -> DataFrame:
    """One row per (input row, required column) that is NULL: the column name plus ``report`` columns."""
    flagged = df.select(
        *report,
        F.explode(F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull()
        )).alias("column_name"),
    )
    return flagged.select("column_name", *report)


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values (no NULL part) that occur in more than one row, with their row count."""
    complete = df
    for k in keys:
        complete = complete.filter(F.col(k).isNotNull())
    return (
        complete.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def check_range(
    df: DataFrame, id_col: str, columns: Sequence[str], min_value: int | None = 0, max_value: int | None = None,
) -> DataFrame:
    """One row per (row, column) whose value lies outside the inclusive bounds; NULL passes."""
    def outside(c: str):
        cond = F.lit(False)
        if min_value is not None:
            cond = cond | (F.col(c) < min_value)
        if max_value is not None:
            cond = cond | (F.col(c) > max_value)
        return cond

    flagged = df.select(
        id_col,
        F.explode(F.filter(
            F.array(*[
                F.when(outside(c), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("value")))
                for c in columns
            ]),
            lambda x: x.isNotNull(),
        )).alias("f"),
    )
    return flagged.select(id_col, "f.column_name", "f.value")


def check_recency(df: DataFrame, column: str, now: dt.datetime, days: int = 7) -> DataFrame:
    """One row: the newest ``column`` value and whether it is within ``days`` of ``now``."""
    newest = F.max(column)
    cutoff = ntz(now) - F.expr(f"INTERVAL {int(days)} DAYS")
    return df.agg(
        newest.alias("newest_extracted_at"),
        F.coalesce(newest >= cutoff, F.lit(False)).alias("passed"),
    )


def _not_null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> list:
    return [(table, "not_null", c, F.count_if(F.col(c).isNull())) for c in columns]


def _rows(df: DataFrame, checks: list) -> DataFrame:
    """Evaluate a table's counting checks in one aggregate and return them as report rows."""
    agg = df.agg(*[expr.alias(f"c{i}") for i, (_, _, _, expr) in enumerate(checks)])
    return agg.select(F.explode(F.array(*[
        F.struct(
            F.lit(t).alias("table_name"), F.lit(k).alias("check_name"), F.lit(c).alias("column_name"),
            F.col(f"c{i}").cast("long").alias("failures"),
        )
        for i, (t, k, c, _) in enumerate(checks)
    ])).alias("r")).select("r.*")


def _unique_row(df: DataFrame, table: str, column: str) -> DataFrame:
    dupes = check_unique(df, [column]).agg(F.count(F.lit(1)).alias("failures"))
    return dupes.select(
        F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
        F.lit(column).alias("column_name"), F.col("failures").cast("long"),
    )


def quality_report(
    raw: DataFrame, staged: DataFrame, history: DataFrame, growth: DataFrame, now: dt.datetime,
    recency_days: int = 7,
) -> DataFrame:
    """All sixteen declared checks as ``table_name, check_name, column_name, failures, status``."""
    cutoff = ntz(now) - F.expr(f"INTERVAL {int(recency_days)} DAYS")
    stale = F.when(F.coalesce(F.max("extracted_at") >= cutoff, F.lit(False)), 0).otherwise(1)
    parts = [
        _rows(raw, _not_null_counts(raw, "raw", ["id"])),
        _rows(staged, _not_null_counts(staged, "staging", ["repo_id", "full_name"]) + [
            ("staging", "range", "stars_count", F.count_if(F.col("stars_count") < 0)),
            ("staging", "range", "forks_count", F.count_if(F.col("forks_count") < 0)),
            ("staging", "recency", "extracted_at", stale),
        ]),
        _rows(history, _not_null_counts(history, "history", ["repo_id", "full_name", "stars_count", "snapshot_date"])),
        _rows(growth, _not_null_counts(growth, "growth", ["repo_id", "full_name", "current_stars"])),
        _unique_row(raw, "raw", "id"),
        _unique_row(staged, "staging", "repo_id"),
        _unique_row(growth, "growth", "repo_id"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("status", F.when(F.col("failures") > 0, F.lit("warn")).otherwise(F.lit("pass")))


def _display_time(ts):
    """Timestamp text as ``YYYY-MM-DD HH:MM:SS``, with ``.ffffff`` only when there are microseconds."""
    whole = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    return F.when(F.date_format(ts, "SSSSSS") == "000000", whole).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )


def _count_row(df: DataFrame, name: str) -> DataFrame:
    n = F.count(F.lit(1))
    return df.agg((n > 0).alias("passed"), n.cast("string").alias("value")).select(
        F.lit(name).alias("name"), "passed", "value"
    )


def health_report(
    raw: DataFrame, dim: DataFrame, trending: DataFrame, trends: DataFrame, now: dt.datetime,
    fresh_hours: int = 24,
) -> DataFrame:
    """Six pass/fail checks: four tables non-empty, fresh data, and a most-starred sample row."""
    newest = F.max("extracted_at")
    fresh = raw.agg(newest.alias("t")).select(
        F.lit("Data freshness (< 24h)").alias("name"),
        F.coalesce(F.col("t") > ntz(now) - F.expr(f"INTERVAL {int(fresh_hours)} HOURS"), F.lit(False)).alias("passed"),
        _display_time(F.col("t")).alias("value"),
    )
    # The most-starred row, as the dashboard's first row: stars descending, NULLs last, then repo_id.
    order = F.struct(F.col("stars_count").isNotNull(), F.col("stars_count"), -F.col("repo_id"))
    sample = dim.agg(F.max_by("full_name", order).alias("v"), F.count(F.lit(1)).alias("n")).select(
        F.lit("Sample repo structure").alias("name"), (F.col("n") > 0).alias("passed"), F.col("v").alias("value")
    )
    rows = [
        _count_row(raw, "Raw repositories"),
        _count_row(dim, "Dim repositories"),
        _count_row(trending, "Trending repos"),
        _count_row(trends, "Language trends"),
        fresh,
        sample,
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
