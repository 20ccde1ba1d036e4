"""CSV import and export of the subscriber and lookup tables.

Exports keep text exactly: leading and trailing spaces are not trimmed, a null
is an empty field and an empty string a quoted empty field, so the files read
back unchanged.  Quotes inside fields are doubled, as RFC 4180 writes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdrflow import schemas
from cdrflow.workspace import made_here

_TEXT_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def all_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def write_csv(df: DataFrame, path: str) -> None:
    """Write a table as a UTF-8 CSV folder with a header.

    A folder that this run made is replaced; any other that exists is an error.
    """
    df.write.mode("overwrite" if made_here(path) else "errorifexists").options(**_TEXT_OPTIONS).csv(path)


def _uses_all_columns(schema: T.StructType) -> Column:
    """A condition that always holds; the reader only checks the columns that a query uses."""
    return F.length(F.concat_ws("", *schema.fieldNames())) >= 0


def read_text_csv(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read a CSV file or folder with a header, every column as text.

    An unquoted empty field reads as null and a quoted empty field as an empty
    string (the null marker is set to a character that never occurs in text).

    A file whose fields may hold line breaks can't be split, so one task reads
    it whole.  Without ``line_breaks`` many tasks read a large file, and a row
    with a line break, which looks like two short ones, fails the read.
    """
    reader = spark.read.schema(all_text(schema)).options(**_TEXT_OPTIONS).option("nullValue", "\u0000")
    if line_breaks:
        return reader.option("multiLine", "true").csv(path)
    return reader.option("mode", "FAILFAST").csv(path).where(_uses_all_columns(schema))


def read_subscribers_csv(spark: SparkSession, path: str, line_breaks: bool = False) -> DataFrame:
    """Subscriber lines exported as CSV; every column is text."""
    return read_text_csv(spark, path, schemas.SUBSCRIBERS, line_breaks)


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """The product catalog CSV, a short file whose descriptions may hold line breaks; every column is text."""
    return read_text_csv(spark, path, schemas.CATALOG, line_breaks=True)


def read_rate_plans_csv(spark: SparkSession, path: str) -> DataFrame:
    """The tariff CSV with typed prices and limits.

    Blank lines between plans are skipped and an empty field is null.  The
    header must name the declared columns, and a value that does not fit its
    type fails the read instead of turning into null.
    """
    return (
        spark.read.schema(schemas.RATE_PLANS)
        .options(**_TEXT_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
        .where(_uses_all_columns(schemas.RATE_PLANS))
    )
