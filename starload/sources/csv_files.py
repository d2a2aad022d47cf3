"""CSV files on storage: typed reads of delivered files and exports of gold
tables with a header and minimal quoting that read back unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Minimal quoting: a field is quoted only when it holds the separator, a
# quote or a line break; inner quotes are doubled; NULL is an empty
# unquoted field and an empty string a quoted empty field.
# Leading and trailing spaces are data, so the writer must not trim them.
EXPORT_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                  "nullValue": "", "emptyValue": '""', "quoteAll": "false",
                  "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On read, an unquoted empty field stands for NULL. The parser substitutes
# ``nullValue`` for it and then maps that text to NULL, while a quoted empty
# field yields ``emptyValue``; a control character keeps the two apart.
NULL_MARK = "\u0000"
READ_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"',
                "nullValue": NULL_MARK, "emptyValue": "", "multiLine": "true",
                "mode": "FAILFAST", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false"}


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line."""
    df.write.mode("errorifexists").options(**EXPORT_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema_ddl: str,
             null_token: str | None = None) -> DataFrame:
    """Read CSV files with a header into ``schema_ddl`` columns."""
    options = dict(READ_OPTIONS)
    if null_token is not None:
        options["nullValue"] = null_token
    return spark.read.schema(schema_ddl).options(**options).csv(path)
