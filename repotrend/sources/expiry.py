"""What lies in a warehouse or scratch folder that nobody needs any more. Nothing is removed here."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repotrend.functions.formats import ntz
from repotrend.sources.tables import PARTS, VERSIONS, read_log

#: Folders that ``new_run_folder`` names, and those that Spark writes reliable checkpoints to.
_RUN = r"^(.*?/[^/]+-\d{8}T\d{6}-[0-9a-f]{12})/"
_CHECKPOINT = r"^(.*/[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}/rdd-\d+)/"
_VERSION = r"^(.*?)/v=[^/]+/"


def _plain(path: Column) -> Column:
    """A path without its scheme and host, as logs and listings write these differently."""
    return F.regexp_replace(path, r"^[A-Za-z][\w+.-]*:(//[^/]*)?", "")


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, "/[^/]+$", "")


def live_paths(log: DataFrame, before: dt.datetime) -> DataFrame:
    """``path`` of every version or part in a table's ``log`` that was current at ``before`` or has been since."""
    order, part = F.struct("committed_at", "version"), F.col("part") if "part" in log.columns else F.lit("")
    past = F.when(F.col("committed_at") <= ntz(before.astimezone(dt.timezone.utc).replace(tzinfo=None)), order)
    entries = log.select(part.alias("part"), "path", order.alias("order"), past.alias("past"))
    replaced = F.max("past").over(Window.partitionBy("part"))
    # An entry without a part starts the table afresh, so it ends all parts before it.
    restart = entries.where("part is null and past is not null").agg(F.max("past").alias("at")).select("at.*").first()
    if restart["version"] is not None:
        replaced = F.greatest(replaced, F.struct(ntz(restart["committed_at"]).alias("committed_at"), F.lit(restart["version"]).alias("version")))
    current = entries.withColumn("replaced", replaced).where("path is not null and (replaced is null or order >= replaced)")
    return current.select(_plain(F.col("path")).alias("path"))


def expired_files(spark: SparkSession, root: str, before: dt.datetime, in_use: Sequence[str] = ()) -> DataFrame:
    """Folders under ``root`` whose files nobody needs: ``kind, folder, files, bytes, last_modified``.

    ``before`` is when the oldest reader or job still running began. Files
    changed since then are never listed, nor is a version that was current then
    or later. The kinds are

    * ``version``: replaced versions and parts of tables, and those of writes that failed;
    * ``checkpoint``: reliable checkpoints of other sessions;
    * ``run``: other files in the folders of single runs.

    ``in_use`` names warehouses and folders of streams that live on inside such
    a run folder: only their replaced versions are listed. Files that a table in
    use refers to are kept wherever they lie, and files that the library did not
    name itself are never listed.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root).select(
        _plain(F.col("path")).alias("path"), "length", "modificationTime"
    )
    path = F.col("path")
    kept = reduce(lambda a, b: a | b, [path.startswith(_text(folder)) for folder in in_use], F.lit(False))
    run, checkpoint = F.regexp_extract(path, _RUN, 1), F.regexp_extract(path, _CHECKPOINT, 1)
    table = F.regexp_extract(path, _VERSION, 1)
    own = spark.sparkContext.getCheckpointDir()
    kind = (
        F.when(path.startswith(_text(own)) if own else F.lit(False), None)
        .when(checkpoint != "", "checkpoint").when((run != "") & ~kept, "run").when(table != "", "version")
    )
    files = files.withColumn("kind", kind).withColumn("table", table)

    # One entry per table; the logs themselves stay distributed.
    scheme = _scheme(root)
    tables = [r["table"] for r in files.where("kind = 'version'").select("table").distinct().collect()]
    logs = [read_log(spark, f"{scheme}{name}/{log}") for name in tables for log in (VERSIONS, PARTS)]
    live = [live_paths(log, before) for log in logs if log is not None]
    old = files.where(F.col("kind").isNotNull() & (F.col("modificationTime") < F.lit(before)))
    if live:
        # A log names a file, its folder or, for a table that Spark has partitioned, the folder above.
        named = F.explode(F.array(path, _parent(path), _parent(_parent(path)))).alias("named")
        needed = old.select("path", named).join(reduce(DataFrame.unionByName, live).select(path.alias("named")), "named", "left_semi")
        old = old.join(needed, "path", "left_anti")
    folder = F.when(F.col("kind") == "run", run).when(F.col("kind") == "checkpoint", checkpoint).otherwise(_parent(path))
    return old.groupBy("kind", folder.alias("folder")).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes"), F.max("modificationTime").alias("last_modified")
    )


def _scheme(path: str) -> str:
    """The scheme and host of ``path``, or nothing."""
    scheme, found, rest = path.partition("://")
    return scheme + found + rest.partition("/")[0] if found else ""


def _text(path: str) -> str:
    """``path`` without scheme and host, closed by a slash."""
    return path[len(_scheme(path)):].removeprefix("file:").rstrip("/") + "/"
