"""Reading the warehouse tables a job works on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; naming ``columns`` prunes the scan to them."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def require_columns(df: DataFrame, required: Sequence[str], what: str = "input") -> None:
    """Raise naming every required column the frame lacks."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{what} is missing required columns: {missing}")
