"""File and console sinks for decoded records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ingestgate.sinks.loads import LOAD

# CSV options that keep text exactly: quotes doubled, padding kept, '' written
# as "" and NULL as \\N, line breaks inside quoted fields.  Read back with the same options.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Change all text columns; texts that look like the mark for NULL have one more backslash in the files."""
    return df.select(*(change(F.col(n)).alias(n) if t == "string" else F.col(n) for n, t in df.dtypes))


def _mark(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmark(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\{2,}N\z"), text.substr(F.lit(2), F.length(text))).otherwise(text)


def write_csv(rows: DataFrame, path: str, load_id: str) -> None:
    """Write one load of a CSV folder, with a header row in every file, in place of what an earlier attempt left under its name."""
    _texts(rows, _mark).write.mode("overwrite").options(**CSV_OPTIONS).csv(f"{path}/{LOAD}={load_id}")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All loads written by :func:`write_csv`, without the load column."""
    return _texts(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path).drop(LOAD), _unmark)


def stream_console(stream: DataFrame, num_rows: int = 20, truncate: bool = True, trigger: dict | None = None) -> StreamingQuery:
    """Print the first rows of each micro-batch in append mode, for debugging.

    Spark's own console sink brings every row of a batch to the driver before it prints the first ones.  Here all rows are
    computed where they are, and each task gives only those that may be printed.

    There is no checkpoint of its own choosing (Spark uses a throw-away one), so a restart starts over.
    """

    def show(batch: DataFrame, number: int) -> None:
        rule = "-" * 43
        print(rule, f"Batch: {number}", rule, sep="\n")
        batch.orderBy(F.monotonically_increasing_id()).limit(num_rows + 1).show(num_rows, truncate)

    writer = stream.writeStream.foreachBatch(show).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
