"""Normalisation of inconsistently spelled labels.

The analyses compare strings exactly, so ``upi`` and ``UPI `` do not match ``UPI``, and an order
marked ``delivered`` is not counted as delivered. ``ignoring_case`` emulates a case-insensitive
database collation, and ``with_standard_labels`` emulates one that also ignores trailing spaces.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.frames import union_all
from platewise.operators.joins import broadcast_if_small
from platewise.plans.enrichment import PricingConfig
from platewise.schema import CUSTOMERS, ORDERS, PARTNERS, RESTAURANTS, Table
from platewise.sources.marketplace import Marketplace

# Each table's label columns and their kinds. Columns of one kind share spellings across tables.
LABEL_KINDS = {
    CUSTOMERS: {
        "city": "city",
        "loyalty_tier": "tier",
        "preferred_payment_method": "payment",
    },
    RESTAURANTS: {"city": "city", "cuisine": "cuisine", "price_category": "price"},
    PARTNERS: {"city": "city", "vehicle_type": "vehicle"},
    ORDERS: {"payment_method": "payment", "order_status": "status"},
}

# Spellings that the analyses compare against. These take precedence over more frequent variants.
KNOWN_SPELLINGS = {
    "status": ("Delivered", "Cancelled", "Failed", "Placed"),
    "tier": ("Bronze", "Silver", "Gold", "Platinum"),
    "price": ("Budget", "Mid-range", "Premium"),
    "vehicle": ("Bike", "Scooter"),
    "cuisine": PricingConfig.rainy_day_cuisines,
}


def _lower_case(text: Column) -> Column:
    # Under the default collation, Spark would use the system locale.
    return F.lower(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")


def _match_known_spelling(kind: Column, lowercase_label: Column) -> Column:
    matches = [
        F.when((kind == known_kind) & (lowercase_label == spelling.lower()), spelling)
        for known_kind, spellings in KNOWN_SPELLINGS.items()
        for spelling in spellings
    ]
    return F.coalesce(*matches)


def ignoring_case(tables: Marketplace) -> Marketplace:
    """Return the tables with each label mapped to its known spelling, or otherwise lowercased.

    Whitespace and accents remain significant. No extra pass over the tables is needed.
    """

    def normalise_case(table: Table) -> DataFrame:
        kinds = LABEL_KINDS.get(table, {})
        df = tables[table].withColumns(
            {name: _lower_case(F.col(name)) for name in kinds}
        )
        return df.withColumns(
            {
                name: F.coalesce(_match_known_spelling(F.lit(kind), F.col(name)), name)
                for name, kind in kinds.items()
            }
        )

    return Marketplace(normalise_case)


def _label_struct(kind: str, column: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(column).alias("spelling"))


def label_variants(tables: Marketplace) -> DataFrame:
    """Find each ``spelling`` that differs from its ``standard`` only in case or trailing spaces.

    The standard is the matching entry in ``KNOWN_SPELLINGS``, even if the tables never use it.
    If there is none, it is the spelling with the most ``uses``, with ties broken by sort order.
    """
    labels = union_all(
        tables[table].select(
            F.inline(F.array(*map(_label_struct, kinds.values(), kinds)))
        )
        for table, kinds in LABEL_KINDS.items()
    )
    spelling_counts = (
        labels.dropna()
        .groupBy("kind", "spelling")
        .agg(F.count("*").alias("uses"))
        .withColumn("folded", _lower_case(F.rtrim("spelling")))
    )
    most_frequent = F.min_by("spelling", F.struct(-F.col("uses"), "spelling"))
    standard = F.coalesce(
        _match_known_spelling(F.col("kind"), F.col("folded")), most_frequent
    )
    standard_spellings = spelling_counts.groupBy("kind", "folded").agg(
        standard.alias("standard")
    )
    return (
        spelling_counts.join(standard_spellings, ["kind", "folded"])
        .filter(F.col("spelling") != F.col("standard"))
        .select("kind", "spelling", "standard", "uses")
    )


def with_standard_labels(tables: Marketplace) -> Marketplace:
    """Return the tables with every label mapped to its standard spelling."""
    variants = broadcast_if_small(label_variants(tables))

    def standardise_labels(table: Table) -> DataFrame:
        df = tables[table]
        for column, kind in LABEL_KINDS.get(table, {}).items():
            replacements = variants.filter(F.col("kind") == kind).withColumnRenamed(
                "spelling", column
            )
            df = (
                df.join(replacements, column, "left")
                .withColumn(column, F.coalesce("standard", column))
                .select(df.columns)
            )
        return df

    return Marketplace(standardise_labels)
