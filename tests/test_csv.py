"""Tests for CSV I/O: round trips of typed tables and line-by-line reads of raw exports.

The malformed lines and edge-case strings are synthetic.
"""

import csv
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from platewise import Marketplace
from platewise.jobs.queries import export_customers_csv
from platewise.schema import EXPORT_LINES, ORDERS
from platewise.sources.csv_files import read_csv, write_csv
from platewise.sources.raw_csv import (
    parse_lines,
    read_export,
    restore_files,
    split_fields,
)
from tests.support import rows_of, settings, collect_column

HEADER = ",".join(ORDERS.columns)


def read_csv_texts(directory: Path) -> list[str]:
    return [file.read_bytes().decode() for file in sorted(directory.glob("*.csv"))]


def test_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\u2028",
        "🛵",
        "a",
    ]
    texts = [
        "".join(chars)
        for size in range(1, 5)
        for chars in product(alphabet, repeat=size)
    ]
    texts += ["NULL", "null", "NaN", "\\N", "x" * 100_000]
    rows = [(text, number, text) for number, text in enumerate(texts)]
    schema = "first string, number int, last string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path))
    actual = rows_of(read_csv(spark, str(tmp_path), schema))
    assert sorted(actual, key=lambda row: row[1]) == rows


def test_round_trip_preserves_single_column_null_row(spark, tmp_path):
    write_csv(spark.sql("SELECT CAST(NULL AS decimal(5,1)) AS x"), str(tmp_path))
    assert rows_of(read_csv(spark, str(tmp_path), "x decimal(5,1)")) == [(None,)]


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, market, tmp_path
):
    export_customers_csv(
        spark, market(customers=[{"customer_id": "old"}]), str(tmp_path)
    )
    customer = {
        "customer_id": "C1",
        "customer_name": 'Bo "B", Jr.',
        "city": "",
        "signup_date": "0099-01-02",
        "avg_order_value": 5,
    }
    export_customers_csv(spark, market(customers=[customer]), str(tmp_path))
    (text,) = read_csv_texts(tmp_path / "customers")
    assert text.splitlines()[1:] == ['C1,"Bo ""B"", Jr.",,0099-01-02,,5.00,']
    assert next(csv.DictReader(text.splitlines()))["customer_name"] == 'Bo "B", Jr.'


def test_write_csv_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for path in (tmp_path, notes):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert notes.read_text() == "keep me"


@pytest.mark.parametrize("line_breaks", [True, False])
def test_reads_single_file_with_bom_and_crlf(spark, tmp_path, line_breaks):
    text = f"{HEADER}\r\nA,,,2024-01-02,,549.9,,Failed\r\n"
    (tmp_path / "orders.csv").write_bytes(text.encode("utf-8-sig"))
    orders = Marketplace.from_csv(spark, str(tmp_path), line_breaks).orders
    actual = rows_of(orders, "order_date", "order_value", "order_status")
    assert actual == [(date(2024, 1, 2), Decimal("549.90"), "Failed")]


@pytest.mark.parametrize(
    "text", ["number,amount\n1,lots\n", "amount,number\n1,2\n"], ids=["value", "header"]
)
def test_read_csv_fails_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "bad.csv").write_text(text)
    with pytest.raises((Py4JJavaError, PySparkException)):
        read_csv(spark, str(tmp_path), "number int, amount decimal(5,2)").collect()


def test_read_export_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="orders.csv"):
        read_export(spark, str(tmp_path), ORDERS)


def test_only_first_line_of_each_file_is_header_regardless_of_partitioning(
    spark, tmp_path
):
    data_lines = [f"line {number}" for number in range(400)]
    (tmp_path / "orders_1.csv").write_text("\n".join(["any header", *data_lines]))
    (tmp_path / "orders_2.csv").write_bytes(
        f"{HEADER}\r\n{HEADER}\r\n\r\n \r\na\rb\r\n".encode()
    )
    (tmp_path / "orders_3.csv").write_text("\nafter an empty header\n")
    (tmp_path / "orders_4.csv").write_text("")
    (tmp_path / "deliveries.csv").write_text("header\nanother table\n")
    expected = [("orders_1.csv", line) for line in data_lines]
    expected += [("orders_2.csv", line) for line in (HEADER, " ", "a\rb")]
    expected += [("orders_3.csv", "after an empty header")]
    conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, conf):
        lines = read_export(spark, str(tmp_path), ORDERS)
        assert Counter(rows_of(lines, "file_name", "line_text")) == Counter(expected)


def test_large_archived_file_is_restored_in_chunks_with_original_name(spark, tmp_path):
    line_numbers = [1, 2, 3, 999_999, 1_000_000, 1_000_001, 5_000_000]
    rows = [
        (n, "orders", "März/2024 +1.csv", n, f"line {n}")
        for n in reversed(line_numbers)
    ]
    export_dir = str(tmp_path / "exports")
    restore_files(spark.createDataFrame(rows, EXPORT_LINES.ddl), export_dir, [ORDERS])
    lines = rows_of(read_export(spark, export_dir, ORDERS), "file_name", "line_text")
    assert Counter(lines) == Counter(
        ("März/2024 +1.csv", f"line {n}") for n in line_numbers[1:]
    )


def test_parse_lines_assigns_parse_status(spark):
    cases = {
        '"A ""1"", x",,"",2024-02-29,23:59:59,-1.005,\\,': (
            "ok",
            'A "1", x',
            Decimal("-1.01"),
        ),
        "A,,,,,99999999.994,,": ("ok", "A", Decimal("99999999.99")),
        "A,,,,,99999999.995,,": ("bad_value", "A", None),
        "A,,,2023-02-29,,7,,": ("bad_value", "A", 7),
        "A,,,,,1e3,,": ("bad_value", "A", None),
        '"' + 'x""' * 50_000 + '",,,,,7,,': ("bad_value", None, 7),
        "A,,,,,7,": ("malformed", None, None),
        'A"B,,,,,7,,': ("malformed", None, None),
        '"A,,,,,7,,': ("malformed", None, None),
        '"",' * 50_000: ("malformed", None, None),
    }
    parsed = parse_lines(
        spark.createDataFrame([(c,) for c in cases], "line_text string"), ORDERS
    )
    assert collect_column(parsed, "line_text") == list(cases)
    assert rows_of(parsed, "parse_status", "order_id", "order_value") == list(
        cases.values()
    )


def test_split_fields_accepts_exactly_the_well_formed_lines(spark):
    max_len = 7
    lines = [
        "".join(chars)
        for size in range(max_len + 1)
        for chars in product('a,"', repeat=size)
    ]
    tokens = {
        '"' + value.replace('"', '""') + '"': value
        for value in lines
        if len(value) < max_len
    }
    tokens.update((value, value) for value in lines if set(value) <= {"a"})

    def generate_valid_lines(remaining_len: int):
        for token, value in tokens.items():
            if len(token) <= remaining_len:
                yield token, [value]
                for rest, values in generate_valid_lines(
                    remaining_len - len(token) - 1
                ):
                    yield f"{token},{rest}", [value, *values]

    split_df = split_fields(
        spark.createDataFrame([(line,) for line in lines], "line_text string")
    )
    accepted = rows_of(split_df.dropna(subset="fields"))
    actual = {
        line: [field.replace('""', '"') for field in fields]
        for line, fields in accepted
    }
    assert actual == dict(generate_valid_lines(max_len))
