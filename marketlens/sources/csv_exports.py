"""A CSV form that gives back every value exactly, and a reader for whole exports in it.

Plain CSV has one way to write both a missing value and an empty text, and shortens times to milliseconds. Here every value
is written as the text that Spark's casts read back. A missing value is ``\\N``; a text that starts with a backslash
gets another one in front. Everything else stays as it is, so other programs can read the files too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources.tables import SCHEMAS, MarketTables

MISSING = r"\N"
#: Line breaks inside values keep Spark from splitting a file, so a file holds at most so many rows.
ROWS_PER_FILE = 500_000
OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_csv_export(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df``, whose columns are atomic, to a new folder at ``path``; an existing one is an error."""
    def written(field: T.StructField):
        text = F.col(field.name).cast("string")
        if isinstance(field.dataType, T.StringType):
            text = F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)
        return F.coalesce(text, F.lit(MISSING)).alias(field.name)

    (df.select([written(f) for f in df.schema.fields]).write.options(**OPTIONS)
     .option("maxRecordsPerFile", rows_per_file).csv(path))


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read what :func:`write_csv_export` wrote; a value that doesn't fit its column's type is an error.

    Only tables with line breaks inside values need ``multi_line``. Without it, large files are read by many tasks.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**OPTIONS).option("nullValue", MISSING).option("multiLine", multi_line).schema(texts).csv(path)

    def read(field: T.StructField):
        text = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            return F.when(text.startswith("\\"), F.substr(text, F.lit(2))).otherwise(text).alias(field.name)
        return text.cast(field.dataType).alias(field.name)

    return raw.select([read(f) for f in schema.fields])


@dataclass
class CsvExports(MarketTables):
    """The marketplace tables as exported to ``<base_dir>/<name>.csv``. Only reviews hold free text with line breaks."""

    file_format: str = "csv"

    def table(self, logical: str) -> DataFrame:
        return read_csv_export(self.spark, self.path(logical), SCHEMAS[logical], multi_line=logical == "reviews")
