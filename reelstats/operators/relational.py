"""General relational steps the reports are built from.

Each is a thin, declarative DataFrame step: Catalyst pushes the filters and the
column pruning of these steps down to the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames named by keyword, e.g. ``run_sql(spark, q, films=df)``.

    Each DataFrame becomes a temporary view of this session under its keyword,
    so the query names tables plainly and may chain CTEs.  The plan is resolved
    when the query is parsed, so a later view of the same name does not change
    the returned DataFrame.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def filter_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL (NaN is a value, not NULL)."""
    return df.where(F.col(col).isNull())


def filter_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every listed column is non-NULL; NaN passes."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_range(df: DataFrame, col: str, gt=None, ge=None, lt=None, le=None) -> DataFrame:
    """Rows whose ``col`` passes every given bound; NULL passes none."""
    c = F.col(col)
    cond = c.isNotNull()
    for bound, test in ((gt, c.__gt__), (ge, c.__ge__), (lt, c.__lt__), (le, c.__le__)):
        if bound is not None:
            cond = cond & test(F.lit(bound))
    return df.where(cond)
