"""Readers for the stored Parquet tables of a deployment.

Tables live as ``<tables_dir>/<name>.parquet``.  Reads are lazy and declarative,
so column pruning (``ReadSchema``) and filter pushdown (``PushedFilters``) reach
the Parquet scan through every operator built on top.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RELEASE_COLUMNS = (
    "agg_level", "inst_level", "institution", "degree_level", "cip_level", "cipcode",
    "grad_cohort", "grad_cohort_years", "y1_p25_earnings", "y1_p50_earnings",
    "y1_p75_earnings", "y5_p50_earnings", "y10_p50_earnings", "y1_grads_earn",
    "y5_grads_earn", "y10_grads_earn", "y1_ipeds_count", "y5_ipeds_count",
    "y10_ipeds_count", "status_y1_earnings",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Lazy scan of one stored table."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored Parquet folder, or no rows where nothing has been written yet.

    Only a missing path counts as empty; any other error is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``; its content isn't read."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
