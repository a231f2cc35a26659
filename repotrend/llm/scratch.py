"""Tables written once and read by several later steps of one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from repotrend.sources.tables import new_run_folder


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    the expensive step and every reader sees the same rows.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
