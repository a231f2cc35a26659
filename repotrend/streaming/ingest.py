"""Streaming ingest: merge newly landed search responses into the raw repository table.

Landed files are read with the declared response schema by a file stream and
processed with ``foreachBatch``.  The stream's checkpoint records which files
were processed, so a restarted query picks up exactly the files it has not
merged yet; each batch is an idempotent merge, so a batch repeated after a
failure changes nothing.

The merge must equal the batch ingest over everything landed: a load with any
error status contributes nothing, even pages of it that were merged in an
earlier batch.  Each batch therefore keeps its valid hits and the loads it saw
fail under its epoch number.  Normally the batch's hits are merged into the
current raw table; when a batch reveals a failure of a load that already
contributed (looked up in a small per-epoch table of load ids), the raw table
is rebuilt from the initial table and every kept hit of loads that have not
failed.  A batch without such news rewrites only the buckets its hits fall into.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from repotrend.functions.schemas import RESPONSES_DDL
from repotrend.operators.merge import upsert_by_key, upsert_into
from repotrend.sources.responses import failed_loads, ingestible_records
from repotrend.sources.tables import BUCKET, BUCKETS, read_buckets, register_parts, with_bucket, write_parts


@dataclass(frozen=True)
class IngestState:
    """Where the stream keeps the raw table and its own bookkeeping."""

    raw_root: str
    state_root: str
    buckets: int = BUCKETS

    @property
    def initial(self) -> str:
        return f"{self.state_root}/initial"

    @property
    def hits(self) -> str:
        return f"{self.state_root}/hits"

    @property
    def failed(self) -> str:
        return f"{self.state_root}/failed"

    @property
    def loads(self) -> str:
        return f"{self.state_root}/loads"


def prepare(spark: SparkSession, state: IngestState, target: DataFrame) -> None:
    """Seed the raw table with ``target`` unless the stream already owns one."""
    if read_buckets(spark, state.raw_root, buckets=state.buckets) is None:
        target.write.mode("overwrite").parquet(state.initial)
        register_parts(spark, state.raw_root, state.initial)


def read_table(spark: SparkSession, state: IngestState) -> DataFrame:
    """The raw table as the batches so far have left it."""
    return read_buckets(spark, state.raw_root, buckets=state.buckets).drop(BUCKET)


class MergeBatch:
    """The ``foreachBatch`` function: one idempotent merge per micro-batch."""

    def __init__(self, state: IngestState):
        self.state = state

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = self.state
        hits = ingestible_records(batch)
        failed_now = failed_loads(batch).select("load_id")
        hits.write.mode("overwrite").parquet(f"{state.hits}/epoch={epoch_id}")
        spark.read.parquet(f"{state.hits}/epoch={epoch_id}").select("load_id").distinct().write.mode(
            "overwrite"
        ).parquet(f"{state.loads}/epoch={epoch_id}")
        failed_now.write.mode("overwrite").parquet(f"{state.failed}/epoch={epoch_id}")

        all_failed = spark.read.parquet(state.failed).select("load_id").distinct()
        # One row per load and epoch: whether a load failing now already contributed is a
        # lookup in this small table, not a scan of every kept hit.
        earlier = spark.read.parquet(state.loads).filter(F.col("epoch") < epoch_id).select("load_id")
        revoked = earlier.join(spark.read.parquet(f"{state.failed}/epoch={epoch_id}"), "load_id", "left_semi")

        if revoked.limit(1).count() > 0:
            kept = spark.read.parquet(state.hits)
            surviving = kept.drop("epoch").join(all_failed, "load_id", "left_anti")
            merged = upsert_by_key(spark.read.parquet(state.initial), surviving)
            write_parts(with_bucket(merged, "id", state.buckets), state.raw_root, BUCKET, afresh=True)
        else:
            fresh = spark.read.parquet(f"{state.hits}/epoch={epoch_id}").join(all_failed, "load_id", "left_anti")
            upsert_into(state.raw_root, fresh, state.buckets)


def start(
    spark: SparkSession,
    landing: str,
    state: IngestState,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest stream over ``landing`` and process everything landed so far."""
    reader = spark.readStream.schema(RESPONSES_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (
        reader.parquet(landing)
        .writeStream.foreachBatch(MergeBatch(state))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_until_caught_up(
    spark: SparkSession, landing: str, state: IngestState, checkpoint: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream until every landed file is merged; return the raw table."""
    query = start(spark, landing, state, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_table(spark, state)
