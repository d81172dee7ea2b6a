"""Small test corpora and helpers. All texts are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.sources.scratch import stage
from platewise.sql_text import load_sql_statements
from tests.support import rows_of, to_tuples

# Column names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = (
    "_work",
    "_WORK_",
    "doc",
    "node",
    "label",
    "score",
    "kept",
    "end",
    "a.b",
    "rows",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n\n\n",
    "one",
    "nul\x00inside nul\x00 nul",
    "no break here \x1c\x85 Ünïcödé İstanbul ΟΔΟΣ J̌ é 😀 漢字",
    "x" * 5000,
    "123 456 !!! ???",
)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
):
    """Materialize the rows as a DataFrame backed by up to three files."""
    return stage(spark.createDataFrame(list(rows), schema).coalesce(3))


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit("own").alias(name) for name in CLASHING_NAMES))


def collect_sorted_by_id(result: DataFrame, *columns: str) -> list:
    """Collect the columns sorted by ``doc_id``, as tuples or as scalars for a single column."""
    rows = sorted(rows_of(result, "doc_id", *columns), key=lambda row: row[0])
    return [row[1:] if len(columns) > 1 else row[1] for row in rows]


def collect_multiset(result: DataFrame, *columns: str) -> Counter:
    return Counter(rows_of(result, *columns))


def assert_matches_statement(result: DataFrame, data_dir: str, name: str) -> None:
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        expected = connection.sql(
            load_sql_statements("platewise.llm")[name]
        ).to_arrow_table()
    assert result.columns == expected.column_names
    assert collect_multiset(result) == Counter(to_tuples(expected))


def to_arrow_texts(texts: Iterable[str | None]) -> pa.Array:
    return pa.array([text or "" for text in texts], pa.string())
