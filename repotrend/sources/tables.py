"""Reading input tables and publishing results.

Published tables live under a warehouse folder.  Two write patterns keep a run
that dies half-way from damaging live data:

* **versioned replace**: a replaced table is written to a fresh version folder
  and only then made current by appending one row to the table's ``_versions``
  log.  Readers resolve the newest committed version, so a failed write leaves
  the previous version in place, and a table can be rebuilt from itself.
* **replaced parts**: a table cut into parts (the star history into days, the raw
  repositories into buckets by a hash of the id) takes each rewritten part at a
  new path and names that path in the table's ``_parts`` log.  Readers take every
  part from its newest logged path, so a run that stops between writing and
  logging leaves all parts as they were, and a small merge rewrites few of them.

An existing table can start either kind by its path, without a copy.

Scratch space for runs comes from the session's ``spark.checkpoint.dir``, the
shared folder a cluster names for reliable checkpoints.
"""

from __future__ import annotations

import datetime as dt
import uuid
import zlib
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"
PARTS = "_parts"
NO_PART = "__HIVE_DEFAULT_PARTITION__"  # how Spark names the partition of null values
BUCKET = "_bucket"
#: Buckets of a table unless it is told otherwise; large tables want more.
BUCKETS = 32
#: Setting for the folder that published tables last in; without it they lie in the shared scratch folder.
WAREHOUSE_SETTING = "spark.repotrend.warehouse"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def work_root(spark: SparkSession) -> str:
    """The shared scratch folder: ``spark.checkpoint.dir``, else the context's checkpoint folder,
    else a folder under the SQL warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_repotrend_work"


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared scratch root for one run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{label}-{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable: point the context at the shared scratch root if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = work_root(spark) + "/checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return root


def lasting_root(spark: SparkSession, folder: str, name: str) -> str:
    """Where the table ``name`` made from the tables in ``folder`` is published, run after run.

    The setting ``spark.repotrend.warehouse`` names the root; scratch space may be cleared.
    """
    source = folder.rstrip("/")
    root = spark.conf.get(WAREHOUSE_SETTING, None) or f"{work_root(spark)}/published"
    return f"{root.rstrip('/')}/{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}/{name}"


def _new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _commit(spark: SparkSession, log: str, version: str, rows: list[tuple], fields: str) -> None:
    """Append one file with ``rows``, their version and the time to a log: all of them become visible at once."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    entries = spark.createDataFrame(
        [(version, *row, now) for row in rows], f"version string, {fields}, committed_at timestamp_ntz"
    )
    entries.coalesce(1).write.mode("append").parquet(log)


def append_log(spark: SparkSession, log: str, rows: list[tuple], fields: str) -> None:
    """Append ``rows`` (DDL ``fields``) to a log; each batch has a ``version`` and the time it was ``committed_at``."""
    _commit(spark, log, _new_version(), rows, fields)


def read_log(spark: SparkSession, log: str) -> DataFrame | None:
    """All rows of a log, or None before its first commit."""
    try:
        return spark.read.parquet(log)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # nothing was committed yet
            return None
        raise


def register_version(spark: SparkSession, root: str, path: str) -> None:
    """Make the Parquet table at ``path`` the current version of the table at ``root``, where it lies."""
    _commit(spark, f"{root.rstrip('/')}/{VERSIONS}", _new_version(), [(path,)], "path string")


def write_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current."""
    version = _new_version()
    path = f"{root.rstrip('/')}/v={version}"
    df.write.mode("error").parquet(path)
    _commit(df.sparkSession, f"{root.rstrip('/')}/{VERSIONS}", version, [(path,)], "path string")
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of the table at ``root``, or None."""
    log = read_log(spark, f"{root.rstrip('/')}/{VERSIONS}")
    if log is None:
        return None
    row = log.agg(F.max_by("path", F.struct("committed_at", "version")).alias("p")).first()
    return row["p"] if row else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def register_parts(spark: SparkSession, root: str, path: str) -> None:
    """Start the table of parts at ``root`` afresh from the Parquet table at ``path``, where it lies.

    That table serves every part until the part is replaced.
    """
    _commit(spark, f"{root.rstrip('/')}/{PARTS}", _new_version(), [(None, path)], "part string, path string")


def write_parts(df: DataFrame, root: str, part: str, afresh: bool = False) -> None:
    """Replace the parts (column ``part``) present in ``df`` in the table at ``root``; all other parts stay.

    ``df`` may read the table itself. Rows of one part are gathered into few
    files, and a large part is split. ``afresh`` drops all parts written before.
    Rows whose part is null count as one more part.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    version = _new_version()
    path = f"{root}/v={version}"
    df.hint("rebalance", part).write.mode("error").partitionBy(part).parquet(path)
    # The files' folders name the parts, so no row is read back.
    folders = {unquote(file.rsplit("/", 2)[1]) for file in spark.read.schema(df.schema).parquet(path).inputFiles()}
    rows = [(f.removeprefix(f"{part}="), f"{path}/{f}") for f in sorted(folders) if f.startswith(f"{part}=")]
    _commit(spark, f"{root}/{PARTS}", version, [(None, None)] * afresh + rows, "part string, path string")


def read_parts(spark: SparkSession, root: str, part: str, kind: str, value: Column | None = None) -> DataFrame | None:
    """The table of parts at ``root``, or None before its first commit.

    ``kind`` is the type of the column ``part``. ``value`` computes it for a
    registered table that lacks it. The log holds one entry per replaced part,
    so what reaches the driver is bounded by the number of days or buckets.
    """
    root = root.rstrip("/")
    log = read_log(spark, f"{root}/{PARTS}")
    if log is None:
        return None
    order = F.struct("committed_at", "version")
    newest = log.groupBy("part").agg(F.max_by("path", order).alias("path"), F.max(order).alias("at")).collect()
    start = next((r for r in newest if r["part"] is None), None)
    parts = {r["part"]: r["path"] for r in newest if r["part"] is not None and (start is None or r["at"] >= start["at"])}
    found = []
    if start is not None and start["path"] is not None:
        base = spark.read.parquet(start["path"])
        base = base if value is None else base.withColumn(part, value)
        replaced = F.col(part).isin([F.lit(name).cast(kind) for name in parts if name != NO_PART])
        found.append(base.where(~F.coalesce(replaced, F.lit(NO_PART in parts))))
    if parts:
        rewritten = spark.read.option("basePath", root).parquet(*parts.values()).drop("v")
        found.append(rewritten.withColumn(part, F.col(part).cast(kind)))
    if not found:
        return None
    return found[0] if len(found) == 1 else found[0].unionByName(found[1], allowMissingColumns=True)


def write_days(df: DataFrame, root: str, day: str = "snapshot_date", afresh: bool = False) -> None:
    """Replace the days (column ``day``) present in ``df`` in the daily table at ``root``."""
    write_parts(df, root, day, afresh)


def read_days(spark: SparkSession, root: str, day: str = "snapshot_date") -> DataFrame | None:
    """The daily table at ``root``, or None before its first commit."""
    return read_parts(spark, root, day, "date")


def with_bucket(df: DataFrame, key: str, buckets: int) -> DataFrame:
    """``df`` with the column ``BUCKET``, from a hash of ``key``. A table's number of buckets must never change."""
    return df.withColumn(BUCKET, _bucket(key, buckets))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def read_buckets(spark: SparkSession, root: str, key: str = "id", buckets: int = BUCKETS) -> DataFrame | None:
    """The table at ``root`` that is kept in buckets of ``key``, with the column ``BUCKET``; None before its first commit."""
    return read_parts(spark, root, BUCKET, "int", _bucket(key, buckets))


def publish(
    df: DataFrame, warehouse: str, layer: str, name: str, kind: str = "table",
    partition_by: str | None = None, full_refresh: bool = False,
) -> DataFrame:
    """Publish ``df`` in a named layer as a ``view``, a replaced ``table`` or an
    ``incremental`` partitioned table, and return it read back.

    * view: a temporary view ``<layer>_<name>``; nothing is written;
    * table: a new version under ``<warehouse>/<layer>/<name>``, made current on success;
    * incremental: the days (``partition_by``) in ``df`` are replaced and all others
      kept; ``full_refresh`` drops the others.
    """
    spark = df.sparkSession
    if kind == "view":
        view = f"{layer}_{name}"
        df.createOrReplaceTempView(view)
        return spark.table(view)
    root = f"{warehouse.rstrip('/')}/{layer}/{name}"
    if kind == "table":
        return spark.read.parquet(write_version(df, root))
    if kind == "incremental":
        if partition_by is None:
            raise ValueError("an incremental table needs a partition column")
        write_days(df, root, partition_by, afresh=full_refresh)
        current = read_days(spark, root, partition_by)
        return df.limit(0) if current is None else current.select(*df.columns)
    raise ValueError(f"unknown publication kind: {kind}")
