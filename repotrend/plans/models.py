"""The seven published models: built in order, each under a lasting name in its layer.

What a name stands for is kept in a small list beside the tables, so any session
finds every model by name. A *view* stores nothing: it is computed from the
models it reads when it is opened. A *table* is replaced as a whole, and the
*incremental* history takes in the day of the run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repotrend.operators import history as hist
from repotrend.operators import marts, metrics
from repotrend.plans import refresh as runs
from repotrend.sources.tables import append_log, read_current, read_log, write_version

NAMES = "_models"
_FIELDS = "name string, layer string, kind string, as_of date, now timestamp_ntz"
Read = Callable[[str], DataFrame]


@dataclass(frozen=True)
class Model:
    """``build`` makes the model from a function that opens other models by name, and the run's date and time."""

    layer: str
    kind: str
    stars: str
    build: Callable[[Read, dt.date, dt.datetime], DataFrame]


MODELS = {
    "stage_repositories": Model("staging", "view", "stars_count", lambda read, as_of, now: (
        metrics.stage_repositories(read("repositories"), as_of))),
    "growth_metrics": Model("intermediate", "view", "stars_count", lambda read, as_of, now: (
        metrics.growth_metrics(read("stage_repositories"), as_of))),
    "dim_repositories": Model("marts", "table", "stars_count", lambda read, as_of, now: (
        metrics.dim_repositories(read("growth_metrics"), now))),
    "language_trends": Model("marts", "table", "total_stars", lambda read, as_of, now: (
        marts.language_trends(read("growth_metrics")))),
    "star_history": Model("marts", "incremental", "stars_count", lambda read, as_of, now: read("growth_metrics")),
    "star_growth": Model("marts", "view", "current_stars", lambda read, as_of, now: (
        hist.star_growth(read("star_history"), as_of))),
    "trending_repos": Model("marts", "table", "stars_count", lambda read, as_of, now: (
        marts.trending_repos(read("growth_metrics"), read("star_growth")))),
}


def build_models(
    spark: SparkSession, root: str, raw_path: str, history_path: str, as_of: dt.date, now: dt.datetime,
) -> DataFrame:
    """Build and publish all models under ``root``; returns ``list_models``.

    The first build starts from the raw table and the history at the given
    paths, which are used where they lie. Later builds keep both. Building
    again from the same inputs gives the same models.
    """
    warehouse = runs.Warehouse(root)
    runs.initialise(spark, warehouse, raw_path, history_path)

    def read(name: str) -> DataFrame:
        return _open(spark, root, name, as_of, now)

    for name, model in MODELS.items():
        if model.kind == "table":
            write_version(model.build(read, as_of, now), _place(root, name))
        elif model.kind == "incremental":
            runs.snapshot_day(spark, warehouse, model.build(read, as_of, now), as_of, now)
        append_log(spark, f"{root}/{NAMES}", [(name, model.layer, model.kind, as_of, now)], _FIELDS)
    return list_models(spark, root)


def read_model(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The model published as ``name`` under ``root``, by this or any other session."""
    entry = next((r for r in _published(spark, root) if r["name"] == name), None)
    if entry is None:
        raise LookupError(f"no model {name} is published under {root}")
    return _open(spark, root, name, entry["as_of"], entry["now"])


def list_models(spark: SparkSession, root: str) -> DataFrame:
    """``layer, model, kind, row_count, total_stars`` of every published model, each opened by its name."""
    found = [
        read_model(spark, root, r["name"]).agg(
            F.count("*").alias("row_count"), F.sum(MODELS[r["name"]].stars).cast("long").alias("total_stars")
        ).select(F.lit(r["layer"]).alias("layer"), F.lit(r["name"]).alias("model"), F.lit(r["kind"]).alias("kind"), "row_count", "total_stars")
        for r in _published(spark, root)
    ]
    return reduce(DataFrame.unionByName, found)


def _place(root: str, name: str) -> str:
    return f"{root}/{MODELS[name].layer}/{name}"


def _open(spark: SparkSession, root: str, name: str, as_of: dt.date, now: dt.datetime) -> DataFrame:
    if name == "repositories":
        return runs.read_repositories(spark, runs.Warehouse(root))
    kind = MODELS[name].kind
    if kind == "table":
        return read_current(spark, _place(root, name))
    if kind == "incremental":
        return runs.read_history(spark, runs.Warehouse(root))
    return MODELS[name].build(lambda other: _open(spark, root, other, as_of, now), as_of, now)


def _published(spark: SparkSession, root: str) -> list:
    """The newest entry of each name."""
    log = read_log(spark, f"{root}/{NAMES}")
    if log is None:
        return []
    newest = F.max_by(F.struct("layer", "kind", "as_of", "now"), F.struct("committed_at", "version")).alias("entry")
    return log.groupBy("name").agg(newest).select("name", "entry.*").collect()
