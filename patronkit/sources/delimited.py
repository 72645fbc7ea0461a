"""CSV and TSV readers and writers that round-trip free text losslessly."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.runtime import run_in_parallel

# Files with multiline values are not splittable, so keep them small.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    # This defaults to the NUL character, which the parser would then drop from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str, separator: str = ",") -> None:
    """Write CSV with headers to a new folder. Nulls are empty fields; empty strings are ``""``."""
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "lineSep": "\n",
        "maxRecordsPerFile": ROWS_PER_FILE,
    }
    df.write.options(**options).csv(folder)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, separator: str = ","
) -> DataFrame:
    """Read CSV files with a header and quoted, possibly multiline values.

    ``schema`` is applied by position, so an unnamed index column can be read as ``row_id``.
    Without a schema, Spark infers types in an extra pass. Malformed rows fail the job instead of
    being parsed as nulls.
    """
    options = {
        **_CSV_OPTIONS,
        "sep": separator,
        "multiLine": True,
        "mode": "FAILFAST",
        # Empty fields are always null. A unique sentinel prevents "" from also being read as null.
        "nullValue": uuid.uuid4().hex,
        "inferSchema": schema is None,
    }
    return spark.read.options(**options).csv(path, schema=schema)


def write_tsv(df: DataFrame, folder: str) -> None:
    """Write tab-separated files using ``write_csv``."""
    write_csv(df, folder, "\t")


def read_tsv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read tab-separated files using ``read_csv``."""
    return read_csv(spark, path, schema, "\t")


def publish_tsv(df: DataFrame, folder: str, name: str) -> None:
    """Write the report ``name`` as unquoted TSV, overwriting any previous output.

    Unquoted values cannot contain tabs or line breaks, so these are replaced with spaces.
    """
    sanitized_columns = {
        column: F.translate(column, "\t\r\n", "   ")
        for column, dtype in df.dtypes
        if dtype == "string"
    }
    options = {**_CSV_OPTIONS, "sep": "\t", "quote": "", "escape": "", "emptyValue": ""}
    df.withColumns(sanitized_columns).write.mode("overwrite").options(**options).csv(
        f"{folder}/{name}"
    )


def write_reports(
    spark: SparkSession, folder: str, reports: Mapping[str, DataFrame]
) -> None:
    """Write each report as CSV to a new subfolder named after the report."""
    run_in_parallel(
        spark, lambda name: write_csv(reports[name], f"{folder}/{name}"), reports
    )
