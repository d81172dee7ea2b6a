"""Entry points that run each analysis with default settings on a directory of Parquet tables.

The analyses fall into three groups that intentionally handle duplicate rows differently:

* the business report and the advanced report count every stored row, including duplicates;
* the exploratory report first drops duplicates and imputes missing delivery times;
* the others count each order and each delivery once.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.operators import sampling
from platewise.plans import (
    campaigns,
    cities,
    customers,
    delivery_times,
    demand,
    enrichment,
    facts,
    festivals,
    fleet_load,
    identifiers,
    labels,
    matching,
    overview,
    partners,
    quality,
    reordering,
    restaurants,
    sketches,
)
from platewise.schema import CORE_TABLES
from platewise.sources.marketplace import Marketplace, parquet_path
from platewise.sources.scratch import stage

# Default as-of date for the 2023-2024 reporting period.
REPORT_DATE = date(2025, 1, 1)


def _trips(tables: Marketplace, by: Sequence[str]) -> DataFrame:
    return facts.order_trips(tables.orders, tables.deliveries, by)


def _clean_sales(tables: Marketplace, by: Sequence[str]) -> DataFrame:
    return facts.clean_order_sales(tables.orders, tables.deliveries, by)


def _clean_trips(tables: Marketplace, by: Sequence[str]) -> DataFrame:
    return facts.clean_order_trips(tables.orders, tables.deliveries, by)


# Data quality


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the raw exports that do not match their declared type."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.type_violations(tables.export_lines)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate primary keys in the raw exports."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.primary_key_violations(tables.export_lines)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders and deliveries whose foreign keys have no matching parent row."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.foreign_key_violations(tables)


def order_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose data is inconsistent across tables."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return quality.order_consistency_audit(tables)


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that differ from their canonical spelling only in case or trailing spaces."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return labels.label_variants(tables)


def standardised_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order rows with payment method and status in their canonical spelling."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return labels.with_standard_labels(tables).orders


# Business report


def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall order count, revenue, mean order value and cancellation rate."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return overview.business_overview(tables.orders)


def avg_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean delivery time of delivered orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return overview.avg_delivery_time(_trips(tables, by=[]))


def payment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, revenue and share of orders per payment method."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return overview.payment_breakdown(tables.orders)


def top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 restaurants by delivered revenue."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return restaurants.top_restaurants(tables.orders, tables.restaurants)


def cuisine_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered order count, revenue and mean order value per cuisine."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return restaurants.cuisine_performance(tables.orders, tables.restaurants)


def restaurant_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank restaurants by delivered revenue and by order count."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return restaurants.restaurant_ranking(
        _trips(tables, by=["restaurant_id"]), tables.restaurants
    )


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 customers by delivered order count."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.top_customers(tables.orders, tables.customers)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime order count, spend, active span and value segment."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.customer_lifetime_value(tables.orders, tables.customers)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value (RFM)."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.customer_rfm(tables.orders, tables.customers)


def churn_risk(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find customers whose last delivered order is more than 60 days before ``as_of``."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.churn_risk(tables.orders, tables.customers, as_of)


def partner_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each partner's workload, rating and minutes per kilometre."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return partners.partner_efficiency(tables.deliveries, tables.partners)


def vehicle_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivery count, time, distance and rating by vehicle type."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return partners.vehicle_performance(tables.deliveries, tables.partners)


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delivered order count, revenue, order value and delivery time by city."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return cities.city_performance(_trips(tables, by=["customer_id"]), tables.customers)


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered order count and revenue per hour of day, busiest first."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.busiest_hours(tables.orders)


def weekday_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered order count and revenue per weekday."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.weekday_revenue(tables.orders)


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivered revenue and its month-over-month growth."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.monthly_growth(tables.orders)


def peak_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by delivered revenue."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.peak_months(tables.orders)


# Exploratory report


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of the five core tables as stored."""
    return overview.table_profile(
        {
            table.dataset: spark.read.parquet(parquet_path(data_dir, table))
            for table in CORE_TABLES
        }
    )


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned delivered orders enriched with calendar and delivery columns."""
    tables = Marketplace.from_parquet(spark, data_dir)
    columns = ["delivery_id", "order_id", "delivery_rating", "distance_km"]
    trips = stage(facts.clean_deliveries(tables.deliveries, *columns))
    return facts.delivered_orders(tables.orders.distinct(), trips)


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, cancellation rate, revenue, delivery time and active customers."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return overview.headline_kpis(_clean_trips(tables, by=["customer_id"]))


def kpi_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the five headline KPIs as display text."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return overview.kpi_summary_text(_clean_trips(tables, by=["customer_id"]))


def monthly_revenue_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly delivered revenue, normalised to a 30-day month."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.monthly_revenue_normalized(_clean_sales(tables, by=["order_date"]))


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per hour of day and flag the peak hours."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.hourly_demand(facts.deduplicate_orders(tables.orders, "order_time"))


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivered revenue per city."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return cities.city_revenue(
        _clean_sales(tables, by=["customer_id"]), tables.customers
    )


def cuisine_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cuisine's count and share of delivered orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return restaurants.cuisine_share(
        _clean_sales(tables, by=["restaurant_id"]), tables.restaurants
    )


def delivery_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of delivery times, with their mean and median."""
    tables = Marketplace.from_parquet(spark, data_dir)
    trips = facts.clean_deliveries(tables.deliveries, "order_id")
    return delivery_times.delivery_time_distribution(tables.orders, trips)


def restaurant_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 restaurants by delivered revenue, with chart labels."""
    tables = Marketplace.from_parquet(spark, data_dir)
    sales = _clean_sales(tables, by=["restaurant_id"])
    return restaurants.restaurant_leaderboard(sales, tables.restaurants)


def weekday_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per weekday, Monday first."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.weekday_demand(facts.deduplicate_orders(tables.orders, "order_date"))


def partner_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's experience, delivery count, delivery time and rating."""
    tables = Marketplace.from_parquet(spark, data_dir)
    trips = facts.clean_deliveries(tables.deliveries, "partner_id", "delivery_rating")
    return partners.partner_workload(trips, tables.partners)


def distance_time_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of delivery time on distance and evaluate it at 100 points."""
    tables = Marketplace.from_parquet(spark, data_dir)
    trips = facts.clean_deliveries(tables.deliveries, "distance_km")
    return delivery_times.distance_time_trend(trips)


def distance_time_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of delivery distance and time, to plot behind the trend line."""
    tables = Marketplace.from_parquet(spark, data_dir)
    trips = facts.clean_deliveries(tables.deliveries, "distance_km")
    return delivery_times.distance_time_density(trips)


def payment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per payment method."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return overview.payment_counts(
        facts.deduplicate_orders(tables.orders, "payment_method")
    )


# Advanced report: chart data. Its persisted tables are in platewise.jobs.queries.


def top_scored_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 restaurants by performance score, with chart labels."""
    tables = Marketplace.from_parquet(spark, data_dir)
    trips = _trips(tables, by=["restaurant_id"])
    return restaurants.top_scored_restaurants(trips, tables.restaurants)


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of customers in each value segment."""
    tables = Marketplace.from_parquet(spark, data_dir)
    sales = facts.order_sales(
        tables.orders, tables.deliveries, by=["customer_id", "order_date"]
    )
    return customers.segment_distribution(
        customers.customer_segments(sales, tables.customers)
    )


def segment_spend_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of customer order frequency and spend for each value segment."""
    tables = Marketplace.from_parquet(spark, data_dir)
    sales = facts.order_sales(
        tables.orders, tables.deliveries, by=["customer_id", "order_date"]
    )
    return customers.segment_spend_density(
        customers.customer_segments(sales, tables.customers)
    )


def demand_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by weekday and hour, as a 7x24 pivot table."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.demand_heatmap(tables.orders)


def monthly_order_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per month, regardless of status."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.monthly_order_volume(tables.orders)


def experience_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partner experience with mean rating, by rating tier."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return partners.experience_vs_rating(
        partners.partner_tiers(tables.deliveries, tables.partners)
    )


# Customers, markets and service


def loyalty_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and actual order value per loyalty tier."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.loyalty_order_value(tables.orders, tables.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by cohort month and months since first order."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.cohort_retention(tables.orders)


def segment_migration(
    spark: SparkSession, data_dir: str, from_year: int = 2023
) -> DataFrame:
    """Compute year-over-year customer transitions between value segments."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.segment_migration(tables.orders, from_year, from_year + 1)


def customer_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's favourites, reorder interval and preferred payment method usage."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return customers.customer_habits(
        tables.orders, tables.customers, tables.restaurants
    )


def rating_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare partner and restaurant ratings, both as stored and per delivery."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return overview.rating_comparison(
        tables.partners, tables.restaurants, tables.deliveries
    )


def city_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's share and cumulative share of delivered revenue."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return cities.city_revenue_concentration(tables.orders, tables.customers)


def city_month_top_restaurants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling restaurants per city and month."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return cities.city_month_top_restaurants(
        tables.orders, tables.customers, tables.restaurants
    )


def demand_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's planned share of demand with its actual share of orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return demand.demand_calendar(tables.orders, tables.calendar)


def festival_demand_calendar(
    spark: SparkSession,
    data_dir: str,
    events: Sequence[festivals.Event] = festivals.FESTIVALS,
    rainy_days: Sequence[date] = (),
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compare planned and actual daily demand using a festival list instead of a calendar table."""
    orders = Marketplace.from_parquet(spark, data_dir).orders
    calendar = festivals.festival_calendar(
        orders, events, rainy_days, first_day, last_day
    )
    return demand.demand_calendar(orders, calendar)


def peak_delivery_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent deliveries per city and day, alongside the partner count."""
    return fleet_load.peak_delivery_load(Marketplace.from_parquet(spark, data_dir))


def reorder_after_experience(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the 60-day reorder rate after an on-time, late, cancelled or failed order."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return reordering.reorder_after_experience(tables.orders, tables.deliveries, as_of)


def lateness_rating_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual delivery ratings with the expected drop for late deliveries."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery_times.lateness_rating_impact(tables.orders, tables.deliveries)


def rain_peak_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cancellations, order value and delivery time by rain, event day and peak hour."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery_times.rain_peak_impact(
        tables.orders, tables.deliveries, tables.calendar
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per city and month, and for every rollup of the two."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sketches.approx_active_customers(tables.orders, tables.customers)


def approx_delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail delivery time percentiles per city and hour of day."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return delivery_times.delivery_time_percentiles(
        tables.orders, tables.deliveries, tables.customers
    )


def approx_dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: restaurants, customers and partners with a large share of activity."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sketches.approx_dominant_accounts(tables.orders, tables.deliveries)


# Day-to-day operations


def tag_peak_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each order with peak-hour and weekend flags."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return enrichment.tag_peak_orders(tables.orders)


def adjust_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each order's value for price category, event and rain."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return enrichment.adjust_order_value(
        tables.orders, tables.restaurants, tables.calendar
    )


def estimate_delivery_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each delivery's duration in minutes and compute the estimation error."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return enrichment.estimate_delivery_time(enrichment.dispatch_facts(tables))


def match_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a restaurant for each request, weighted by rating and preferred cuisine."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return matching.match_restaurant(
        tables.order_requests, tables.restaurants, tables.cuisine_preferences
    )


def assign_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each order a partner sampled from the customer's city."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return matching.assign_partner(tables.orders, tables.customers, tables.partners)


def assign_weighted_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a campaign group, with probabilities that depend on loyalty tier."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return campaigns.assign_campaign_groups(tables.customers)


def allocate_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a voucher budget across customers in proportion to their spend."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return campaigns.allocate_vouchers(tables.orders)


def expand_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one reward coupon per full 500 of each delivered order's value."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return campaigns.generate_reward_coupons(tables.orders)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless sequential ids to all orders in chronological order."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return identifiers.assign_ids(tables.orders)


def disambiguate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build distinct display names for restaurants with the same name and cuisine."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return identifiers.disambiguate_names(tables.restaurants)


def sample_exact(spark: SparkSession, data_dir: str, size: int = 500) -> DataFrame:
    """Return a reproducible random sample of exactly ``size`` orders."""
    tables = Marketplace.from_parquet(spark, data_dir)
    return sampling.sample_exact(tables.orders, "order_id", size)
