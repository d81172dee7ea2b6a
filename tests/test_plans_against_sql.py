"""Check that each analysis matches its reference SQL on both typical and edge-case datasets."""

import pytest

from platewise import Marketplace
from platewise.plans import customers, facts, queries
from platewise.sql_text import load_sql_statements
from tests.support import assert_matches_sql

STATEMENTS = load_sql_statements("platewise.plans")


@pytest.mark.parametrize(
    "name", [n for n in STATEMENTS if n != "festival_demand_calendar"]
)
def test_analysis_matches_sql(spark, on_every_folder, name):
    query = getattr(queries, name)
    statement = STATEMENTS[name]
    on_every_folder(
        lambda data_dir: assert_matches_sql(query(spark, data_dir), data_dir, statement)
    )


def test_festival_calendar_matches_sql_or_rejects_out_of_range_date(
    spark, on_every_folder, awkward_dir
):
    def check_dataset(data_dir: str) -> None:
        if data_dir == awkward_dir:
            with pytest.raises(ValueError, match="1500-02-28"):
                queries.festival_demand_calendar(spark, data_dir)
        else:
            calendar_df = queries.festival_demand_calendar(spark, data_dir)
            assert_matches_sql(
                calendar_df, data_dir, STATEMENTS["festival_demand_calendar"]
            )

    on_every_folder(check_dataset)


def test_order_sales_matches_sql_above_broadcast_limit(spark, awkward_dir):
    tables = Marketplace.from_parquet(spark, awkward_dir)
    sales_df = facts.order_sales(tables.orders, tables.deliveries, broadcast_ids=0)
    density_df = customers.segment_spend_density(
        customers.customer_segments(sales_df, tables.customers)
    )
    assert_matches_sql(density_df, awkward_dir, STATEMENTS["segment_spend_density"])
