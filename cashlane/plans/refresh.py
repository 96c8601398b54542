"""Dashboard refresh: every report computed from the source tables and written for the dashboards.

A refresh writes to a folder of its own and is entered in the table ``refreshes``
once all reports are complete. Dashboards read the newest entry, so a refresh that
fails leaves them as they were. Older refreshes stay until the folder's owner
removes them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.operators.bases import line_totals
from cashlane.plans import account_groups, accounts, backlog, finance, logistics, receivables, sales, staff
from cashlane.sources.storage import write_table
from cashlane.sources.tables import Tables

# The reports a refresh writes, by the name the dashboards read them under.
REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "repeat_customer_rate": sales.repeat_customer_rate,
    "product_line_monthly_growth": sales.product_line_monthly_growth,
    "average_basket": sales.average_basket,
    "office_monthly_revenue": sales.office_monthly_revenue,
    "product_gross_margin": sales.product_gross_margin,
    "territory_monthly_revenue": sales.territory_monthly_revenue,
    "product_line_margin": sales.product_line_margin,
    "product_units_by_line": sales.product_units_by_line,
    "product_extremes": sales.product_extremes,
    "customer_extremes": sales.customer_extremes,
    "quarterly_sales_growth": sales.quarterly_sales_growth,
    "rep_unpaid_ratio": staff.rep_unpaid_ratio,
    "rep_revenue": staff.rep_revenue,
    "rep_revenue_with_idle": staff.rep_revenue_with_idle,
    "office_revenue": staff.office_revenue,
    "rep_ranking": staff.rep_ranking,
    "late_orders": logistics.late_orders,
    "critical_stock": logistics.critical_stock,
    "max_ordered_quantity": logistics.max_ordered_quantity,
    "average_processing_time": logistics.average_processing_time,
    "slow_orders": logistics.slow_orders,
    "orders_not_shipped": logistics.orders_not_shipped,
    "late_delivery_rate": logistics.late_delivery_rate,
    "cancelled_orders": logistics.cancelled_orders,
    "customer_receivables": finance.customer_receivables,
    "order_payment_delay": finance.order_payment_delay,
    "average_payment": finance.average_payment,
    "customer_recovery_rate": finance.customer_recovery_rate,
    "average_payment_delay": finance.average_payment_delay,
    "below_average_payers": finance.below_average_payers,
    "late_payments": finance.late_payments,
    "payment_delay_distribution": finance.payment_delay_distribution,
    "year_to_date_revenue": sales.year_to_date_revenue,
    "revenue_cube": sales.revenue_cube,
    "top_customers_per_office": staff.top_customers_per_office,
    "rep_hierarchy_revenue": staff.rep_hierarchy_revenue,
    "product_listing": logistics.product_listing,
    "office_listing": logistics.office_listing,
    "customer_account_summary": finance.customer_account_summary,
    "credit_limit_exposure": finance.credit_limit_exposure,
    "payment_order_allocation": receivables.payment_order_allocation,
    "receivables_aging": receivables.receivables_aging,
    "product_line_price_drift": sales.product_line_price_drift,
    "office_headcount_productivity": sales.office_headcount_productivity,
    "backorder_stock_allocation": logistics.backorder_stock_allocation,
    "open_order_backlog": backlog.open_order_backlog,
    "time_to_ship_curve": backlog.time_to_ship_curve,
    "customer_ledger": accounts.customer_ledger,
    "customer_payment_terms_breach": accounts.customer_payment_terms_breach,
    "customer_account_groups": account_groups.customer_account_groups,
}


#: Reports computed at the same time; small ones leave most of a cluster idle.
CONCURRENT_REPORTS = 6


def refresh_kpi_reports(t: Tables, out_dir: str) -> DataFrame:
    """Write every report and then make this refresh the one that ``latest_report`` reads; return row counts.

    The per-order line totals that most reports start from are written once
    first; the reports then read that table instead of re-aggregating the
    order lines each time. Products are hashed in parts, as several reports run at
    once and each would broadcast them through the driver.
    """
    out = out_dir.rstrip("/")
    run = f"{out}/{uuid.uuid4().hex}"
    per_order = write_table(line_totals(t), f"{run}/order_line_totals")
    t = t.with_table("order_line_totals", per_order).with_table("products", t.products.hint("shuffle_hash"))
    reports = REPORTS | {"payment_reconciliation": lambda t: accounts.payment_reconciliation(t, f"{run}/checked")}

    # Each report is counted by itself: one plan over all of them takes the driver hundreds of megabytes.
    def refresh(name: str) -> tuple[str, int]:
        return name, write_table(reports[name](t), f"{run}/{name}").count()

    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        counts = list(pool.map(refresh, reports))
    spark = per_order.sparkSession
    entry = spark.range(1).select(F.lit(run).alias("folder"), F.current_timestamp().alias("finished_at"))
    entry.write.mode("append").parquet(f"{out}/refreshes")
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def latest_report(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """One report as the last complete refresh under ``out_dir`` wrote it."""
    out = out_dir.rstrip("/")
    folder = spark.read.parquet(f"{out}/refreshes").agg(F.max_by("folder", "finished_at")).first()[0]
    return spark.read.parquet(f"{folder}/{name}")
