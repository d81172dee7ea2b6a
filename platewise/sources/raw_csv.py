"""Strict parsing of raw CSV exports that neither fails on nor drops malformed lines.

Spark's CSV reader repairs stray quotes, accepts ``1e3`` as an amount and drops lines that contain
only spaces, so it cannot report which lines are malformed. These files are read as text instead,
and validated with built-in expressions.

The format: one record per line, with comma-separated fields in schema order. A field containing
a comma or a quote is double-quoted, with inner quotes doubled. An empty field is null, quoted or
not. A backslash is not an escape character, and whitespace is not trimmed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions import prevent_pushdown
from platewise.functions.dates import TIME_OF_DAY_PATTERN
from platewise.operators.joins import broadcast_if_small
from platewise.schema import Table, to_spark_type
from platewise.sources.csv_files import list_table_files
from platewise.sources.scratch import stage

# Quoted and unquoted field content. Neither pattern backtracks, so long lines take linear time.
_QUOTED_FIELD_PATTERN = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'

_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"^-?[0-9]++\z"
_DECIMAL_PATTERN = r"^-?[0-9]++(?:\.[0-9]++)?\z"

_LINES_PER_CHUNK = 1_000_000
_FILE_NAMES_PARQUET = "file_names.parquet"


def restore_files(
    export_lines: DataFrame, folder: str, tables: Sequence[Table]
) -> None:
    """Write the archived lines of the given tables as CSV files in a new folder.

    A large file is split into chunks, each with the table's header, so that no single task has
    to write all of it. Every table gets at least a header.

    A file name may exceed file system limits, so its chunks go in a folder named after its hash,
    and the original names are stored in a lookup table alongside them.
    """
    header_by_table = F.create_map(
        *(
            F.lit(item)
            for table in tables
            for item in (table.name, ",".join(table.columns))
        )
    )
    table_name = F.col("table_name")
    placeholder_headers = (
        export_lines.sparkSession.range(1)
        .select(F.explode(F.map_keys(header_by_table)).alias("table_name"))
        .withColumns(
            {"file_name": F.concat(table_name, F.lit(".csv")), "line_no": F.lit(1)}
        )
    )
    partition_by = ["table_name", "export", "piece"]
    lines = (
        export_lines.filter(table_name.isin([table.name for table in tables]))
        .unionByName(placeholder_headers, allowMissingColumns=True)
        .withColumn("export", F.concat(F.lit("file-"), F.sha2("file_name", 256)))
        .withColumn("piece", F.floor(F.col("line_no") / _LINES_PER_CHUNK))
    )
    chunks = stage(lines.select(*partition_by, "file_name").distinct())
    headers = chunks.withColumn("line_text", header_by_table[table_name])
    sorted_df = (
        lines.filter(F.col("line_no") != 1)
        .unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_by)
        .sortWithinPartitions(*partition_by, F.asc_nulls_first("line_no"))
    )
    sorted_df.select(*partition_by, "line_text").write.partitionBy(*partition_by).text(
        folder, lineSep="\r\n"
    )
    chunks.select("export", "file_name").distinct().write.parquet(
        f"{folder}/{_FILE_NAMES_PARQUET}"
    )


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the data lines of a table's files and add the columns from ``parse_lines``.

    Each line keeps its ``file_name`` and ``line_text`` and gets a unique ``line_id``. Empty lines
    and the first line of each file (the header) are skipped.
    """
    # The ids depend on the input splits, which can change with the size of the cluster.
    # Materialize the lines once before anything relies on an id.
    lines = stage(parse_lines(_read_all_lines(spark, folder, table), table))
    headers = (
        lines.dropna(subset="opens")
        .groupBy("opens")
        .agg(F.min("line_id").alias("line_id"))
    )
    data_lines = lines.join(
        broadcast_if_small(headers.select("line_id")), "line_id", "left_anti"
    )
    return data_lines.filter(F.col("line_text") != "").drop("opens")


def _read_all_lines(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read all lines, setting ``opens`` to the file path for those in a file's first split.

    Chunks written by ``restore_files`` are reported under their original file name.
    """
    raw_df = spark.read.text(list_table_files(spark, folder, table), lineSep="\n")
    line = F.col("value")
    metadata = F.col("_metadata")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    columns = [
        F.monotonically_increasing_id().alias("line_id"),
        line_without_cr.alias("line_text"),
        F.when(metadata["file_block_start"] == 0, metadata["file_path"]).alias("opens"),
    ]
    if "export" not in raw_df.columns:
        return raw_df.select(metadata["file_name"].alias("file_name"), *columns)
    file_names = spark.read.schema("export string, file_name string").parquet(
        f"{folder}/{_FILE_NAMES_PARQUET}"
    )
    return file_names.join(raw_df.select("export", *columns), "export").drop("export")


def split_fields(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into a ``fields`` array, which is null if the quoting is malformed.

    Enclosing quotes are stripped, so quoted and unquoted forms of a value compare equal. Use
    ``field_value`` to unescape inner quotes and convert empty fields to null.
    """
    line = F.col("line_text")
    terminated_line = F.concat(line, F.lit(","))
    field_pattern = F.lit(
        f'"?((?<="){_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?,'
    )
    fields = F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        terminated_line.rlike(
            f'^(?:"{_QUOTED_FIELD_PATTERN}",|{_UNQUOTED_FIELD_PATTERN},)*+\\z'
        ),
        F.regexp_extract_all(terminated_line, field_pattern, 1),
    )
    return lines.withColumn("fields", prevent_pushdown(fields))


def field_value(field_sql: str) -> Column:
    """Unescape an element of ``fields``, given as a SQL expression. Empty fields become null."""
    return F.expr(f"""if({field_sql} = '', NULL, replace({field_sql}, '""', '"'))""")


def _type_violation_sql(column: str, declared_type: str) -> str:
    cast_fails = f"try_cast({column} AS {declared_type}) IS NULL"
    if declared_type.startswith("varchar"):
        checks = {
            "too_long": f"length({column}) > {declared_type.removeprefix('varchar')}"
        }
    elif declared_type == "time":
        checks = {"bad_time": f"{column} NOT RLIKE r'{TIME_OF_DAY_PATTERN}'"}
    elif declared_type == "date":
        checks = {"bad_date": f"{column} NOT RLIKE r'{_DATE_PATTERN}' OR {cast_fails}"}
    elif declared_type == "int" or declared_type.startswith("decimal"):
        pattern = _INTEGER_PATTERN if declared_type == "int" else _DECIMAL_PATTERN
        checks = {
            "bad_number": f"{column} NOT RLIKE r'{pattern}'",
            "out_of_range": cast_fails,
        }
    else:
        raise ValueError(
            f"{column} has a type that exports do not hold: {declared_type}"
        )
    branches = " ".join(
        f"WHEN {check} THEN '{reason}'" for reason, check in checks.items()
    )
    return f"CASE WHEN {column} IS NULL THEN NULL {branches} END"


def type_violation_reason(column: str, declared_type: str) -> Column:
    """Return the reason a string value violates its declared type, or null if valid or null.

    The reason is ``too_long``, ``bad_date``, ``bad_time``, ``bad_number`` or ``out_of_range``.
    Extra decimal places are allowed and are rounded half away from zero.
    """
    return F.expr(_type_violation_sql(column, declared_type))


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add the table's typed columns and a ``parse_status`` to each line.

    The status is ``malformed`` with all columns null, ``bad_value`` with only the invalid
    columns null, or ``ok``.
    """
    # Set ``fields`` to null if the line has the wrong number of fields.
    fields = F.when(F.array_size("fields") == len(table.columns), F.col("fields"))
    raw_values = {
        name: field_value(f"fields[{index}]")
        for index, name in enumerate(table.columns)
    }
    type_checks = [
        f"{_type_violation_sql(column, declared_type)} IS NULL AS {column}_fits"
        for column, declared_type in table.types.items()
    ]
    checked_df = (
        split_fields(lines)
        .withColumn("fields", fields)
        .withColumns(raw_values)
        .selectExpr("*", *type_checks)
    )
    all_valid = " AND ".join(f"{column}_fits" for column in table.columns)
    return checked_df.selectExpr(
        *lines.columns,
        *(
            f"if({column}_fits, try_cast({column} AS {to_spark_type(declared_type)}), NULL) AS {column}"
            for column, declared_type in table.types.items()
        ),
        f"if(fields IS NULL, 'malformed', if({all_valid}, 'ok', 'bad_value')) AS parse_status",
    )
