"""Sales reports: repeat buyers, baskets, margins, product lines and periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashlane.functions.exact import (
    MONEY,
    exact_mean,
    labelled,
    line_revenue,
    norm_text,
    pct,
)
from cashlane.operators.bases import (
    customer_revenue,
    line_totals,
    order_totals,
    product_line_stats,
    with_orders,
)
from cashlane.operators.skew import spread_join
from cashlane.sources.tables import Tables

MONTH_TEXT = "yyyy-MM-01"


def repeat_customer_rate(t: Tables) -> DataFrame:
    """One row: all customers, those with more than one order with lines, and their share.

    The denominator counts every customer, including those who never ordered;
    orders of unknown customers are ignored.
    """
    counts = customer_revenue(t).select("customer_number", "order_count")
    return (t.customers.select("customer_number")
            .join(counts, "customer_number", "left")
            .agg(F.count(F.lit(1)).alias("total_customers"),
                 F.count_if(F.col("order_count") > 1).alias("repeat_customers"))
            .withColumn("repeat_pct", pct("repeat_customers", "total_customers"))
            .withColumn("repeat_label", labelled("repeat_pct", "%")))


def average_basket(t: Tables) -> DataFrame:
    """One row: mean and sum of order totals of known customers, and distinct line orders.

    ``total_orders`` counts distinct order numbers among all lines, orphans
    included; the per-order line aggregate is shared with the totals, so the
    plan reuses one exchange for both.
    """
    known = t.customers.select("customer_number")
    totals = order_totals(t).join(known, "customer_number", "left_semi")
    basket = totals.agg(
        exact_mean(F.sum("revenue"), F.count("revenue"), 2).alias("average_basket"),
        F.sum("revenue").cast(MONEY).alias("total_revenue"))
    orders = line_totals(t).agg(F.count(F.lit(1)).alias("total_orders"))
    return (basket.crossJoin(F.broadcast(orders))
            .select("average_basket", "total_orders", "total_revenue"))


def product_gross_margin(t: Tables) -> DataFrame:
    """Gross margin per product line and product name over all sold lines.

    Same-named products of a line merge. The margin of a product is
    ``revenue - buy_price · units``, equal to the per-line sum of
    ``quantity · (price - buy_price)`` and computed after the per-product
    aggregate, so the best seller never becomes a hot join key.
    """
    stats = product_line_stats(t).select("product_code", "units", "revenue")
    margin = F.col("revenue") - F.col("buy_price") * F.col("units").cast("decimal(20,0)")
    return (t.products.select("product_code", "product_line", "product_name", "buy_price")
            .join(stats, "product_code", "inner")
            .groupBy("product_line", "product_name")
            .agg(F.sum(margin).cast(MONEY).alias("gross_margin"))
            .withColumn("margin_label", labelled("gross_margin", " €"))
            .orderBy("product_line", F.col("gross_margin").desc()))


def _product_margin(t: Tables) -> DataFrame:
    stats = product_line_stats(t).select("product_code", "units", "revenue")
    margin = F.col("revenue") - F.col("buy_price") * F.col("units").cast("decimal(20,0)")
    return (t.products.select("product_code", "product_line", "buy_price")
            .join(stats, "product_code", "inner")
            .select("product_line", margin.alias("gross_margin")))


def product_line_margin(t: Tables) -> DataFrame:
    """Gross margin per product line plus one grand-total row.

    The total row always exists (NULL margin on empty input), so it is a
    global aggregate over the per-line rows rather than a rollup level.
    """
    per_line = (_product_margin(t).groupBy("product_line")
                .agg(F.sum("gross_margin").cast(MONEY).alias("gross_margin")))
    total = per_line.agg(F.sum("gross_margin").cast(MONEY).alias("gross_margin"))
    return (per_line.select("product_line", F.lit(False).alias("is_total"), "gross_margin")
            .unionByName(total.select(F.lit(None).cast("string").alias("product_line"),
                                      F.lit(True).alias("is_total"), "gross_margin")))


def _product_units(t: Tables) -> DataFrame:
    stats = product_line_stats(t).select("product_code", "units")
    return (t.products.join(stats, "product_code", "inner")
            .select("product_line", "product_code", "product_name",
                    F.col("units").alias("total_quantity")))


def product_units_by_line(t: Tables) -> DataFrame:
    """Units sold per product, ordered by product line then units descending."""
    return _product_units(t).orderBy("product_line", F.col("total_quantity").desc())


def product_extremes(t: Tables, k: int = 3) -> DataFrame:
    """The ``k`` best and worst sellers by units within each product line.

    Ties go to the lower product code. Both windows filter on their position,
    which Spark turns into a per-task group limit before the shuffle.
    """
    units = _product_units(t)
    sides = []
    for side, order in (("top", F.col("total_quantity").desc()),
                        ("bottom", F.col("total_quantity").asc())):
        w = Window.partitionBy("product_line").orderBy(order, F.col("product_code"))
        sides.append(units.withColumn("position", F.row_number().over(w).cast("int"))
                     .where(F.col("position") <= k)
                     .select("product_line", F.lit(side).alias("side"), "position",
                             "product_code", "product_name", "total_quantity"))
    return sides[0].unionByName(sides[1])


def customer_extremes(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` highest- and lowest-revenue customers among those with sold lines.

    Each side is a distributed top-k (``orderBy().limit(k)``); ties go to the
    lower customer number. Positions are numbered over the k rows only.
    """
    rev = (customer_revenue(t).select("customer_number", "revenue")
           .join(t.customers.select("customer_number", "customer_name"),
                 "customer_number", "inner"))
    sides = []
    for side, order in (("top", F.col("revenue").desc()), ("bottom", F.col("revenue").asc())):
        picked = rev.orderBy(order, F.col("customer_number")).limit(k)
        w = Window.orderBy(order, F.col("customer_number"))
        sides.append(picked.withColumn("position", F.row_number().over(w).cast("int"))
                     .select(F.lit(side).alias("side"), "position", "customer_number",
                             "customer_name", "revenue"))
    return sides[0].unionByName(sides[1])


def product_line_monthly_growth(t: Tables) -> DataFrame:
    """Units per product line and month, with growth against the line's previous month with sales.

    Months without sales are skipped, not zero-filled; the first month of a
    line has NULL growth. Lines are reduced to (product code, month) before
    the product join.
    """
    headers = t.order_headers.select("order_number",
                                     F.trunc("order_date", "month").alias("month_start"))
    per_code = (with_orders(t.order_details.select("order_number", "product_code", "quantity_ordered"), headers)
                .groupBy("product_code", "month_start")
                .agg(F.sum(F.col("quantity_ordered").cast("bigint")).alias("quantity")))
    per_line = (per_code.join(t.products.select("product_code", "product_line"),
                              "product_code", "inner")
                .groupBy("product_line", "month_start")
                .agg(F.sum("quantity").alias("quantity")))
    w = Window.partitionBy("product_line").orderBy("month_start")
    prev = F.lag("quantity").over(w)
    return (per_line.withColumn("previous", prev)
            .withColumn("growth_pct", pct(F.col("quantity") - F.col("previous"), "previous"))
            .withColumn("growth_label", labelled("growth_pct", " %"))
            .orderBy("product_line", "month_start")
            .select("product_line", F.date_format("month_start", MONTH_TEXT).alias("month"),
                    "quantity", "growth_pct", "growth_label"))


def office_month_grid(t: Tables) -> DataFrame:
    """Every office × every month with an order, with the office's revenue that month (0 if none).

    Revenue follows the customer's current rep to the rep's office (trimmed
    code); customers without a known rep are left out. Orders are reduced to
    (customer, month) before the customer and employee joins. The month list
    is bounded by the calendar span, not by data volume, so it is broadcast.
    """
    months = (t.order_headers.select(F.trunc("order_date", "month").alias("month_start"))
              .distinct())
    per_customer = (order_totals(t)
                    .groupBy("customer_number",
                             F.trunc("order_date", "month").alias("month_start"))
                    .agg(F.sum("revenue").alias("revenue")))
    emp = t.employees.select("employee_number", F.trim("office_code").alias("rep_office"))
    cust = (t.customers.select("customer_number", "sales_rep_employee_number")
            .join(emp, F.col("sales_rep_employee_number") == F.col("employee_number"), "inner")
            .select("customer_number", "rep_office"))
    per_office = (per_customer.join(cust, "customer_number", "inner")
                  .groupBy("rep_office", "month_start")
                  .agg(F.sum("revenue").alias("sales")))
    grid = (t.offices.select("office_code", "city", "territory")
            .crossJoin(F.broadcast(months)))
    return (grid.join(per_office,
                      (grid["office_code"] == per_office["rep_office"])
                      & (grid["month_start"] == per_office["month_start"]), "left")
            .select("office_code", "city", "territory", grid["month_start"],
                    F.coalesce(F.col("sales"), F.lit(0)).cast(MONEY).alias("revenue")))


def office_monthly_revenue(t: Tables) -> DataFrame:
    """Monthly revenue of every office on a dense office × month grid, with growth.

    Growth compares with the office's preceding grid month; it is NULL in the
    first month and after a zero month. The label reads ``Not concerned``
    then, and also when growth rounds to 0.00.
    """
    w = Window.partitionBy("office_code").orderBy("month_start")
    growth = pct(F.col("revenue") - F.col("previous"), "previous")
    label = (F.when(F.col("growth_pct").isNull() | (F.col("growth_pct") == 0),
                    F.lit("Not concerned"))
             .otherwise(labelled("growth_pct", "%")))
    return (office_month_grid(t)
            .withColumn("previous", F.lag("revenue").over(w))
            .withColumn("growth_pct", growth)
            .withColumn("growth_label", label)
            .orderBy("office_code", "month_start")
            .select("office_code", "city", "month_start",
                    F.date_format("month_start", "MMMM yyyy").alias("month_label"),
                    "revenue", "growth_pct", "growth_label"))


def territory_monthly_revenue(t: Tables) -> DataFrame:
    """The office × month grid summed per sales territory, with growth on the previous grid month."""
    per_territory = (office_month_grid(t)
                     .groupBy("territory", "month_start")
                     .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    w = Window.partitionBy("territory").orderBy("month_start")
    return (per_territory.withColumn("previous", F.lag("revenue").over(w))
            .withColumn("growth_pct", pct(F.col("revenue") - F.col("previous"), "previous"))
            .orderBy("territory", "month_start")
            .select("territory", F.date_format("month_start", MONTH_TEXT).alias("month"),
                    "revenue", "growth_pct"))


def office_headcount_productivity(t: Tables) -> DataFrame:
    """Monthly revenue of every office per sales rep, to compare offices of different size.

    Reps are counted as the staff stands now, as no history of it is kept. An
    office without reps has NULL revenue per rep.
    """
    reps = (t.employees.where(norm_text("job_title") == "sales rep")
            .groupBy(F.trim("office_code").alias("office_code")).agg(F.count(F.lit(1)).alias("rep_count")))
    return (office_month_grid(t).join(reps, "office_code", "left")
            .withColumn("rep_count", F.coalesce("rep_count", F.lit(0).cast("bigint")))
            .select("office_code", "city", "month_start", "rep_count", "revenue",
                    exact_mean("revenue", "rep_count", 2).alias("revenue_per_rep")))


def product_line_price_drift(t: Tables) -> DataFrame:
    """Mean price charged per product line and month as a percentage of list price, with its change.

    The change is against the line's previous month with sales. Lines are reduced
    to (product code, month) before the product join.
    """
    months = t.order_headers.select("order_number", F.trunc("order_date", "month").alias("month_start"))
    per_code = (with_orders(t.order_details, months)
                .groupBy("product_code", "month_start")
                .agg(F.sum(line_revenue()).alias("charged"), F.sum(F.col("quantity_ordered").cast("bigint")).alias("units")))
    listed = F.col("units").cast("decimal(20,0)") * F.col("msrp")
    month_before = Window.partitionBy("product_line").orderBy("month_start")
    return (per_code.join(t.products.select("product_code", "product_line", "msrp"), "product_code", "inner")
            .groupBy("product_line", "month_start")
            .agg(pct(F.sum("charged"), F.sum(listed)).alias("price_pct"))
            .withColumn("change_points", (F.col("price_pct") - F.lag("price_pct").over(month_before)).cast(MONEY))
            .select("product_line", F.date_format("month_start", MONTH_TEXT).alias("month"), "price_pct", "change_points"))


def quarterly_sales_growth(t: Tables) -> DataFrame:
    """Revenue per calendar quarter with growth against the previous quarter with sales.

    The first quarter has previous revenue 0, and growth is 0 (not NULL)
    whenever the previous revenue is 0. The window has no partition; it runs
    over one row per quarter.
    """
    per_quarter = (order_totals(t)
                   .groupBy(F.year("order_date").alias("sales_year"),
                            F.quarter("order_date").alias("sales_quarter"))
                   .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    w = Window.orderBy("sales_year", "sales_quarter")
    prev = F.lag("revenue", 1, 0).over(w).cast(MONEY)
    growth = F.coalesce(pct(F.col("revenue") - F.col("previous_revenue"),
                            "previous_revenue", places=7),
                        F.lit(0).cast("decimal(38,7)"))
    return (per_quarter.withColumn("previous_revenue", prev)
            .withColumn("growth_pct", growth)
            .orderBy("sales_year", "sales_quarter")
            .select("sales_year", "sales_quarter", "revenue", "previous_revenue", "growth_pct"))


def year_to_date_revenue(t: Tables) -> DataFrame:
    """Monthly revenue with its running year-to-date and all-time totals.

    Windows run over one row per month with sales.
    """
    per_month = (order_totals(t)
                 .groupBy(F.trunc("order_date", "month").alias("month_start"))
                 .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    upto = (Window.unboundedPreceding, Window.currentRow)
    ytd = Window.partitionBy(F.year("month_start")).orderBy("month_start").rowsBetween(*upto)
    allw = Window.orderBy("month_start").rowsBetween(*upto)
    return (per_month
            .withColumn("ytd_revenue", F.sum("revenue").over(ytd).cast(MONEY))
            .withColumn("cumulative_revenue", F.sum("revenue").over(allw).cast(MONEY))
            .orderBy("month_start"))


def _customer_territory(t: Tables) -> DataFrame:
    emp = t.employees.select("employee_number", F.trim("office_code").alias("rep_office"))
    offices = t.offices.select(F.col("office_code").alias("rep_office"), "territory")
    return (t.customers.select("customer_number", "sales_rep_employee_number")
            .join(emp, F.col("sales_rep_employee_number") == F.col("employee_number"), "left")
            .join(offices, "rep_office", "left")
            .select("customer_number", "territory"))


def revenue_cube(t: Tables) -> DataFrame:
    """Revenue and units over every subset of (territory, product line, year).

    Lines are reduced to (customer, product, year) and then to
    (territory, line, year) before the cube, so the cube's expansion runs on
    a small aggregate. Rolled-up columns are flagged, which tells them apart
    from a genuinely NULL territory.
    """
    headers = t.order_headers.select("order_number", "customer_number",
                                     F.year("order_date").alias("sales_year"))
    per_code = (t.order_details
                .select("order_number", "product_code",
                        line_revenue().alias("revenue"),
                        F.col("quantity_ordered").cast("bigint").alias("units"))
                .join(headers, "order_number", "inner")
                .groupBy("customer_number", "product_code", "sales_year")
                .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))
    with_line = spread_join(per_code, t.products.select("product_code", "product_line"),
                            "product_code", "customer_number", "inner")
    base = (spread_join(with_line, _customer_territory(t), "customer_number", "product_code")
            .groupBy("territory", "product_line", "sales_year")
            .agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units")))
    return (base.cube("territory", "product_line", "sales_year")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"),
                 F.sum("units").alias("units"),
                 F.grouping("territory").cast("boolean").alias("all_territories"),
                 F.grouping("product_line").cast("boolean").alias("all_lines"),
                 F.grouping("sales_year").cast("boolean").alias("all_years"))
            .select("territory", "product_line", "sales_year", "all_territories",
                    "all_lines", "all_years", "revenue", "units"))
