"""Writers of derived tables.

Tables are Parquet folders.  A table that is updated by key only ever grows:
each update appends whole new rows under its number, and readers take the newest
row of each key.  An update that stopped half-way is simply made again under the
same number, and the rows it had left are replaced by equal ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.workspace import new_run_dir

UPDATE_COL = "update_no"


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a Parquet table folder."""
    df.write.mode(mode).parquet(path)


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of the session's shared folder, and read from there.

    What follows doesn't compute it again, also after an executor is lost.
    """
    path = new_run_dir(df.sparkSession, job)
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def find_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The rows of the Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def read_keyed_table(spark: SparkSession, path: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The newest row of each key in the table at ``path``, or None if there is no table.

    ``before`` limits it to updates of a smaller number.  NULL is a key like any
    other.  Rows are combined in each task before the shuffle, so a key that is
    updated very often costs no more than others.
    """
    rows = find_table(spark, path)
    if rows is None:
        return None
    if before is not None:
        rows = rows.where(F.col(UPDATE_COL) < before)
    rest = [c for c in rows.columns if c not in (*keys, UPDATE_COL)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), UPDATE_COL).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def upsert(changes: DataFrame, path: str, number: int | None = None) -> None:
    """Insert or replace rows of a keyed table: ``changes`` has whole new rows, at most one per key.

    ``number`` orders the updates.  A stream passes the number of its batch, so
    that a batch that runs again replaces itself; by default the update comes last.
    """
    if number is None:
        rows = find_table(changes.sparkSession, path)
        last = None if rows is None else rows.agg(F.max(UPDATE_COL)).first()[0]
        number = 0 if last is None else last + 1
    changes.write.mode("append").parquet(f"{path}/{UPDATE_COL}={number}")


# CSV options under which every value reads back exactly: fields that need it
# are quoted (quotes doubled) and keep spaces, commas and line breaks; NULL is
# an unquoted empty field and an empty string a quoted one; times keep
# microseconds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "lineSep": "\n",
}
# On read an unquoted empty field becomes this marker and then NULL, so a quoted
# empty field can stay an empty string.  No written string may equal it.
CSV_NULL_MARKER = "\u0000"


def write_csv_exact(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV files with a header into a new folder ``path``.

    The write fails, rather than lose a value, if a string equals the NULL marker.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.when(c == CSV_NULL_MARKER, F.raise_error(F.lit(f"{f.name} holds the CSV NULL marker"))).otherwise(c)
        cols.append(c.alias(f.name))
    df.select(*cols).write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv_exact`` with an explicit schema."""
    opts = {k: v for k, v in CSV_WRITE_OPTIONS.items() if k not in ("lineSep", "emptyValue")}
    opts.update(multiLine="true", mode="FAILFAST", nullValue=CSV_NULL_MARKER, emptyValue="")
    return spark.read.options(**opts).schema(schema).csv(path)
