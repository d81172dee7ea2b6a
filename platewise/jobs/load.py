"""Load raw CSV exports into typed tables, enforcing types, primary keys and foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.operators.frames import run_concurrently, union_all
from platewise.operators.joins import prepare_for_skew_join
from platewise.schema import CORE_TABLES, Table
from platewise.sources.catalog import Database
from platewise.sources.raw_csv import read_export
from platewise.sources.scratch import stage, staged

QUARANTINE_TABLE = "quarantine"

# Rejection reasons in order of precedence. A line is assigned the first one that applies.
REJECTION_REASONS = (
    "malformed",
    "bad_value",
    "missing_key",
    "repeated",
    "key_conflict",
    "orphan",
)


def load_database(
    spark: SparkSession, input_dir: str, database: str, location: str | None = None
) -> DataFrame:
    """Load the five exports in ``input_dir`` into a database, parent tables first.

    A line is rejected if it cannot be parsed (``malformed``), has an invalid value for its type
    (``bad_value``), has a null primary key (``missing_key``), duplicates a row (``repeated``),
    shares its key with a different row (``key_conflict``), or references a parent that was not
    loaded (``orphan``). Rejections therefore cascade to child tables. Every rejected line is
    written to the ``quarantine`` table with its table name, file name and reason.

    Returns one row per table, with its data line count and the count for each outcome.
    """
    target = Database(spark, database)
    target.create(location)
    sort_key = F.array_position(
        F.lit([table.name for table in CORE_TABLES]), F.col("table_name")
    )
    return _load_tables(spark, input_dir, target).orderBy(sort_key)


@staged
def _load_tables(spark: SparkSession, input_dir: str, target: Database) -> DataFrame:
    def read_and_validate(table: Table) -> DataFrame:
        return _validate_lines(read_export(spark, input_dir, table), table)

    lines_by_table = dict(
        zip(CORE_TABLES, run_concurrently(spark, read_and_validate, CORE_TABLES))
    )
    rejected = []
    for table, lines in lines_by_table.items():
        rows = stage(_validate_keys(lines, table, target))
        target.save(
            table.name, rows.filter(F.col("outcome") == "loaded").select(*table.columns)
        )
        rejected.append(_get_rejected_lines(lines, rows, table))
    target.save(QUARANTINE_TABLE, union_all(rejected))
    return _count_outcomes(lines_by_table, target)


def _validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add a ``fault`` column for line-level errors: parse failures and null primary keys."""
    status = F.col("parse_status")
    error = F.when(status != "ok", status).when(
        F.col(table.key).isNull(), "missing_key"
    )
    return lines.withColumn("fault", error).drop("parse_status")


def _validate_keys(lines: DataFrame, table: Table, target: Database) -> DataFrame:
    """Deduplicate valid lines and add the ``outcome`` of the primary and foreign key checks.

    Each row keeps the ``line_id`` of its first occurrence, ordered by file name and then line
    text, so the result does not depend on input order.
    """
    first_occurrence = F.min(F.struct("file_name", "line_text", "line_id"))
    rows = (
        lines.filter(F.col("fault").isNull())
        .groupBy(*table.columns)
        .agg(first_occurrence["line_id"].alias("line_id"))
    )
    conflicts = (
        rows.groupBy(table.key)
        .agg(F.count("*").alias("variants"))
        .filter("variants > 1")
    )
    rows = rows.join(prepare_for_skew_join(conflicts), table.key, "left")
    outcome = F.when(F.col("variants").isNotNull(), "key_conflict")
    for parent in table.parents:
        match_col = f"in_{parent.name}"
        parent_keys = target.read(parent.name).select(
            parent.key, F.lit(True).alias(match_col)
        )
        rows = rows.join(parent_keys, parent.key, "left")
        outcome = outcome.when(
            F.col(parent.key).isNotNull() & F.col(match_col).isNull(), "orphan"
        )
    return rows.select(
        "line_id", *table.columns, outcome.otherwise("loaded").alias("outcome")
    )


def _get_rejected_lines(lines: DataFrame, rows: DataFrame, table: Table) -> DataFrame:
    # A valid line with no match in the deduplicated rows is a duplicate.
    reason = F.coalesce("fault", "outcome", F.lit("repeated")).alias("reason")
    return (
        lines.join(rows.select("line_id", "outcome"), "line_id", "left")
        .select(F.lit(table.name).alias("table_name"), "file_name", "line_text", reason)
        .filter(F.col("reason") != "loaded")
    )


def _count_outcomes(
    lines_by_table: dict[Table, DataFrame], target: Database
) -> DataFrame:
    """Count input lines and stored rows (loaded or quarantined) independently for each table."""

    def count_rows(df: DataFrame, table: Table, metric: str) -> DataFrame:
        return df.agg(F.lit(table.name), F.lit(metric), F.count("*"))

    count_dfs = [
        target.read(QUARANTINE_TABLE).groupBy("table_name", "reason").count(),
        *(
            count_rows(lines, table, "data_lines")
            for table, lines in lines_by_table.items()
        ),
        *(
            count_rows(target.read(table.name), table, "loaded")
            for table in lines_by_table
        ),
    ]
    return (
        union_all(counts.toDF("table_name", "what", "count") for counts in count_dfs)
        .groupBy("table_name")
        .pivot("what", ["data_lines", *REJECTION_REASONS, "loaded"])
        .sum("count")
        .fillna(0)
    )
