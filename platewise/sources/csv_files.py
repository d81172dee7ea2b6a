"""Read and write typed CSV tables that round-trip exactly.

Uses the standard dialect: UTF-8, a header row, comma delimiters, quotes escaped by doubling, ISO
dates and an empty field for null. Empty strings are therefore read back as null. For files that
may contain malformed lines, see ``platewise.sources.raw_csv``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.schema import Table
from platewise.sources import files

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default value would drop NUL characters inside quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable (one task reads each file), so limit their size.
_ROWS_PER_FILE = 1_000_000


def list_table_files(spark: SparkSession, export_dir: str, table: Table) -> list[str]:
    """List a table's files and subdirectories in an export directory.

    For orders, matches ``orders.csv``, ``orders_*.csv``, ``orders/`` and ``table_name=orders/``.
    """
    name = table.name
    patterns = [f"{name}.csv", f"{name}_*.csv", name, f"table_name={name}"]
    paths = files.list_matching_paths(spark, export_dir, patterns)
    if not paths:
        raise FileNotFoundError(f"{export_dir} holds none of {', '.join(patterns)}")
    return paths


def write_csv(df: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting previous output but not unrelated data.

    Sort order is preserved when the files are read in filename order.
    """
    files.check_replaceable(df.sparkSession, path)
    writer = df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )
    # Quote single-column output: an unquoted null would be an empty line, which readers skip.
    writer.csv(path, mode="overwrite", lineSep="\n", quoteAll=len(df.columns) == 1)


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing if a header or value does not match it.

    Set ``multiline`` to False if no value spans lines; Spark can then split large files.
    """
    reader = spark.read.options(**_CSV_OPTIONS).schema(schema)
    return reader.csv(path, multiLine=multiline, enforceSchema=False, mode="FAILFAST")
