"""Entry points taking ``(spark, path)``: read the tables stored under ``path`` and run one report.

These are what a scheduled job calls. The reports themselves take a
``Tables`` value and live in :mod:`cashlane.plans`, so callers holding
DataFrames from another source (a JDBC extract, a stream sink) use those.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cashlane.operators import bases
from cashlane.plans import (
    account_groups,
    accounts,
    activity,
    backlog,
    baskets,
    cash_forecast,
    changes,
    customers,
    finance,
    growth,
    logistics,
    models,
    preparation,
    receivables,
    recommendations,
    refresh,
    sales,
    sequences,
    staff,
    star,
)
from cashlane.sources import extract
from cashlane.sources.storage import checkpoint_root, output_root, write_table
from cashlane.sources.tables import Tables, read_table, read_tables
from cashlane.streaming import feeds, overdue


def _job(report: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``report`` over the tables stored under a path."""

    def job(spark: SparkSession, path: str) -> DataFrame:
        return report(read_tables(spark, path))

    job.__name__, job.__doc__ = report.__name__, report.__doc__
    return job


def _run_dir(spark: SparkSession, job: str, path: str) -> str:
    """Output folder of one job over one source folder, under the shared output root."""
    tag = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{tag}"


def _checkpoint_dir(spark: SparkSession, job: str, path: str) -> str:
    """Streaming checkpoint of one job over one source folder."""
    tag = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/streams/{job}/{tag}"


order_totals = _job(bases.order_totals)
rep_unpaid_ratio = _job(staff.rep_unpaid_ratio)
rep_revenue = _job(staff.rep_revenue)
rep_revenue_with_idle = _job(staff.rep_revenue_with_idle)
rep_ranking = _job(staff.rep_ranking)
office_revenue = _job(staff.office_revenue)
top_customers_per_office = _job(staff.top_customers_per_office)
late_orders = _job(logistics.late_orders)
late_delivery_rate = _job(logistics.late_delivery_rate)
critical_stock = _job(logistics.critical_stock)
max_ordered_quantity = _job(logistics.max_ordered_quantity)
product_listing = _job(logistics.product_listing)
office_listing = _job(logistics.office_listing)
average_processing_time = _job(logistics.average_processing_time)
slow_orders = _job(logistics.slow_orders)
orders_not_shipped = _job(logistics.orders_not_shipped)
open_order_backlog = _job(backlog.open_order_backlog)
time_to_ship_curve = _job(backlog.time_to_ship_curve)
cancelled_orders = _job(logistics.cancelled_orders)
repeat_customer_rate = _job(sales.repeat_customer_rate)
average_basket = _job(sales.average_basket)
product_gross_margin = _job(sales.product_gross_margin)
product_line_margin = _job(sales.product_line_margin)
product_units_by_line = _job(sales.product_units_by_line)
product_extremes = _job(sales.product_extremes)
customer_extremes = _job(sales.customer_extremes)
product_line_monthly_growth = _job(sales.product_line_monthly_growth)
office_monthly_revenue = _job(sales.office_monthly_revenue)
territory_monthly_revenue = _job(sales.territory_monthly_revenue)
quarterly_sales_growth = _job(sales.quarterly_sales_growth)
year_to_date_revenue = _job(sales.year_to_date_revenue)
revenue_cube = _job(sales.revenue_cube)
revenue_change_drivers = _job(growth.revenue_change_drivers)
revenue_change_points = _job(growth.revenue_change_points)
customer_receivables = _job(finance.customer_receivables)
customer_recovery_rate = _job(finance.customer_recovery_rate)
order_payment_delay = _job(finance.order_payment_delay)
average_payment_delay = _job(finance.average_payment_delay)
late_payments = _job(finance.late_payments)
payment_delay_distribution = _job(finance.payment_delay_distribution)
average_payment = _job(finance.average_payment)
below_average_payers = _job(finance.below_average_payers)
customer_account_summary = _job(finance.customer_account_summary)
credit_limit_exposure = _job(finance.credit_limit_exposure)
product_line_price_drift = _job(sales.product_line_price_drift)
office_headcount_productivity = _job(sales.office_headcount_productivity)
backorder_stock_allocation = _job(logistics.backorder_stock_allocation)
customer_ledger = _job(accounts.customer_ledger)
customer_payment_terms_breach = _job(accounts.customer_payment_terms_breach)


def payment_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Payments against the orders named for them; writes the remittances that fit nothing."""
    return accounts.payment_reconciliation(read_tables(spark, path), _run_dir(spark, "payment_reconciliation", path))


# -- star schema ---------------------------------------------------------------

def fact_order(spark: SparkSession, path: str) -> DataFrame:
    """Order-line fact with customer, rep, office and product keys and line measures."""
    return write_table(star.fact_order(read_tables(spark, path)), _run_dir(spark, "fact_order", path))


def fact_amount(spark: SparkSession, path: str) -> DataFrame:
    """Payment fact with customer, rep and office keys."""
    return write_table(star.fact_amount(read_tables(spark, path)), _run_dir(spark, "fact_amount", path))


dim_product = _job(star.dim_product)
dim_customer = _job(star.dim_customer)
dim_agency = _job(star.dim_agency)
dim_date = _job(star.dim_date)
office_year_measures = _job(star.office_year_measures)
product_line_month_measures = _job(star.product_line_month_measures)


def build_star_schema(spark: SparkSession, path: str) -> DataFrame:
    """Write the six star tables and return their row counts."""
    return star.build_star_schema(read_tables(spark, path),
                                  _run_dir(spark, "star_schema", path))


# -- preparation ---------------------------------------------------------------

conform_order_headers = _job(preparation.conform_order_headers)


def conform_source_tables(spark: SparkSession, path: str) -> DataFrame:
    """Conform and write the seven raw extracts and their quarantine; return row counts."""
    return preparation.conform_source_tables(spark, path,
                                             _run_dir(spark, "conformed_sources", path))


def data_quality_profile(spark: SparkSession, path: str) -> DataFrame:
    """Write and return the per-table count of rows breaking each quality check."""
    return preparation.write_quality_profile(read_tables(spark, path, declared=False),
                                             _run_dir(spark, "quality", path))


orphan_order_lines = _job(preparation.orphan_order_lines)
duplicate_line_rows = _job(preparation.duplicate_line_rows)


def load_source_database(spark: SparkSession, path: str) -> DataFrame:
    """Land the seven source tables in the cluster, typed as declared; return row counts.

    Reads exported files at ``path``; ``extract.jdbc_source`` is the reader
    for a live database.
    """
    return extract.land_tables(extract.file_source(spark, path),
                               _run_dir(spark, "landing", path))


def refresh_kpi_reports(spark: SparkSession, path: str) -> DataFrame:
    """Compute and write every dashboard report, then show them all at once; return their row counts."""
    return refresh.refresh_kpi_reports(read_tables(spark, path),
                                       _run_dir(spark, "kpi_reports", path))


# -- change feed -----------------------------------------------------------------

def apply_order_changes(spark: SparkSession, path: str) -> DataFrame:
    """The stored order table after the change feed is merged into it."""
    t = read_tables(spark, path)
    return changes.merge_order_changes(t.order_headers, t.order_changes, _run_dir(spark, "apply_order_changes", path))


def update_order_fact(spark: SparkSession, path: str) -> DataFrame:
    """The stored order-line fact after the change feed is merged into it."""
    return changes.update_order_fact(read_tables(spark, path), _run_dir(spark, "update_order_fact", path))


order_status_history = _job(changes.order_status_history)


def stream_order_changes(spark: SparkSession, path: str) -> DataFrame:
    """Merge the change feed as a stream into the stored order table; return the table."""
    return feeds.stream_order_changes(spark, f"{path.rstrip('/')}/order_changes.parquet", read_table(spark, path, "order_headers"),
                                      _run_dir(spark, "stream_order_changes", path), _checkpoint_dir(spark, "stream_order_changes", path))


def stream_customer_payments(spark: SparkSession, path: str) -> DataFrame:
    """Running per-customer payment totals kept by a stream over the payment feed."""
    return feeds.stream_customer_payments(spark, f"{path.rstrip('/')}/payments.parquet",
                                          _run_dir(spark, "stream_customer_payments", path),
                                          _checkpoint_dir(spark, "stream_customer_payments", path))


def stream_late_shipment_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Orders flagged by a stream as soon as a change shows them shipped late."""
    return feeds.stream_late_shipment_alerts(
        spark, f"{path.rstrip('/')}/order_changes.parquet",
        _run_dir(spark, "stream_late_shipment_alerts", path),
        _checkpoint_dir(spark, "stream_late_shipment_alerts", path))


def stream_overdue_orders(spark: SparkSession, path: str) -> DataFrame:
    """Orders that passed their required date unshipped, alerted on by a stream without waiting for a change."""
    return overdue.stream_overdue_orders(
        spark, f"{path.rstrip('/')}/order_changes.parquet",
        _run_dir(spark, "stream_overdue_orders", path), _checkpoint_dir(spark, "stream_overdue_orders", path))


def stream_daily_change_counts(spark: SparkSession, path: str) -> DataFrame:
    """Changes per day and kind counted by a stream that accepts changes 11 days late."""
    return feeds.stream_daily_change_counts(
        spark, f"{path.rstrip('/')}/order_changes.parquet",
        _run_dir(spark, "stream_daily_change_counts", path),
        _checkpoint_dir(spark, "stream_daily_change_counts", path))


# -- customers, receivables, staff -------------------------------------------------

customer_account_groups = _job(account_groups.customer_account_groups)
customer_cohort_retention = _job(customers.customer_cohort_retention)
customer_reorder_interval = _job(customers.customer_reorder_interval)
customer_activity_model = _job(activity.customer_activity_model)
customer_rfm_segments = _job(customers.customer_rfm_segments)
payment_order_allocation = _job(receivables.payment_order_allocation)
receivables_aging = _job(receivables.receivables_aging)
cash_receipts_forecast = _job(cash_forecast.cash_receipts_forecast)
rep_hierarchy_revenue = _job(staff.rep_hierarchy_revenue)


def returning_customers_between_periods(spark: SparkSession, path: str) -> DataFrame:
    """Customers that each two calendar years share, estimated from stored daily sketches."""
    return activity.returning_customers_between_years(read_tables(spark, path), _run_dir(spark, "daily_customers", path))


# -- baskets, sketches and models ------------------------------------------------

product_pair_affinity = _job(baskets.product_pair_affinity)
frequent_product_sets = _job(baskets.frequent_product_sets)
purchase_sequences = _job(sequences.purchase_sequences)
product_recommendations = _job(recommendations.product_recommendations)
approx_distinct_customers_by_month = _job(models.approx_distinct_customers_by_month)
approx_order_total_quantiles = _job(models.approx_order_total_quantiles)
customer_kmeans_segments = _job(models.customer_kmeans_segments)
order_lateness_model = _job(models.order_lateness_model)
monthly_revenue_forecast = _job(models.monthly_revenue_forecast)
