"""Streaming star history: one row per repository and day, late observations included.

Observations arrive as landed files, in any order and any number of
micro-batches.  The state lives in two tables of daily rows, for every observed
repository:

* ``days``: per (repository, day) the day's latest observation (count and time)
  and its earliest non-NULL name with that name's time -- enough to fold in more
  observations of the same day later;
* ``history``: the same days with the previous-snapshot columns.

A batch folds its observations into the days it touches, then rewrites the
history of days ``D`` to ``D + 3`` of every touched day ``D``, because a row for
``D`` can change the previous snapshot of the three days after it.  Nothing is
dropped for lateness, so no watermark is needed; both folds are max/min picks,
so repeating a batch changes nothing.  Rewritten days are written to new paths
and then committed together, so a run that stops in between loses nothing.

Whether the history tracks a repository (neither fork nor archived) is decided
when the history is read, so one that is merged or changes later has all its
earlier days.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repotrend.functions.formats import date_lit
from repotrend.operators.history import BACKFILL_COLUMNS, LOOKBACK_DAYS, eligible_ids, with_previous
from repotrend.sources.tables import read_days, write_days

OBSERVATIONS_DDL = (
    "repo_id bigint, full_name string, stars_count bigint, forks_count bigint, search_query string, "
    "load_id string, extracted_at timestamp_ntz, landed_at timestamp_ntz"
)


@dataclass(frozen=True)
class SnapshotState:
    root: str

    @property
    def days(self) -> str:
        return f"{self.root}/days"

    @property
    def history(self) -> str:
        return f"{self.root}/history"


def _fold(rows: DataFrame) -> DataFrame:
    """Combine partial day rows: latest (time, count) wins; earliest named row gives the name."""
    named = F.col("full_name").isNotNull()
    return rows.groupBy("repo_id", "snapshot_date").agg(
        F.max_by(F.struct("stars_count", "extracted_at"), F.struct("extracted_at", "stars_count")).alias("last"),
        F.min_by(F.struct("full_name", "name_at"), F.when(named, F.struct("name_at", "full_name"))).alias("name"),
    ).select(
        "repo_id", "snapshot_date",
        F.col("last.stars_count").alias("stars_count"),
        F.col("last.extracted_at").alias("extracted_at"),
        F.col("name.full_name").alias("full_name"),
        F.col("name.name_at").alias("name_at"),
    )


class FoldBatch:
    """The ``foreachBatch`` function for the history stream."""

    def __init__(self, state: SnapshotState, lookback_days: int = LOOKBACK_DAYS):
        self.state = state
        self.lookback = lookback_days

    def _around(self, touched: list[dt.date], before: int, after: int) -> Column:
        """Whether a row's day is among the touched ones or within so many days of one; reaches the scan."""
        wanted = sorted({d + dt.timedelta(days=k) for d in touched for k in range(-before, after + 1)})
        return F.col("snapshot_date").isin([date_lit(d) for d in wanted])

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        observed = batch.filter(F.col("stars_count").isNotNull() & F.col("extracted_at").isNotNull()).select(
            "repo_id",
            F.to_date("extracted_at").alias("snapshot_date"),
            "stars_count",
            "extracted_at",
            "full_name",
            F.col("extracted_at").alias("name_at"),
        )
        touched = [r["snapshot_date"] for r in observed.select("snapshot_date").distinct().collect()]
        if not touched:
            return

        # Stored days and new observations are combined in one grouping, as a fold of folded rows changes nothing.
        days = read_days(spark, self.state.days)
        if days is not None:
            observed = days.where(self._around(touched, 0, 0)).select(*observed.columns).unionByName(observed)
        write_days(_fold(observed), self.state.days)

        # Each touched day D changes its own row and the previous-snapshot columns of D+1..D+3;
        # those rows need the days back to D-3 as context.
        context = read_days(spark, self.state.days).where(self._around(touched, self.lookback, self.lookback))
        rebuilt = with_previous(context.drop("name_at"), self.lookback)
        write_days(rebuilt.where(self._around(touched, 0, self.lookback)), self.state.history)


def start(
    spark: SparkSession,
    landing: str,
    state: SnapshotState,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the history stream over landed observation files."""
    reader = spark.readStream.schema(OBSERVATIONS_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(FoldBatch(state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_history(spark: SparkSession, state: SnapshotState, raw: DataFrame) -> DataFrame:
    """The history of the repositories that ``raw`` now lists as neither fork nor archived."""
    history = read_days(spark, state.history)
    if history is None:
        raise FileNotFoundError(f"no observation was folded into {state.history} yet")
    return history.join(eligible_ids(raw), "repo_id", "left_semi").select(*BACKFILL_COLUMNS)


def run_until_caught_up(
    spark: SparkSession, landing: str, raw: DataFrame, state: SnapshotState, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream until every landed file is folded in; return the history."""
    query = start(spark, landing, state, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_history(spark, state, raw)
