"""Preparation jobs: conform the raw extracts and profile their quality.

These run before the reports in a refresh. Conforming writes each cleaned
table and a quarantine table; profiling counts the rows that break each
integrity or cleanliness rule, per table, without changing anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.operators.bases import in_parts
from cashlane.operators.conform import REQUIRED, conform_table, quarantine_record
from cashlane.operators.skew import spread_join
from cashlane.sources.storage import write_table
from cashlane.sources.tables import SCHEMAS, SOURCE_TABLES, Tables


def conform_order_headers(t: Tables) -> DataFrame:
    """Order headers conformed: text trimmed, blanks to NULL, rows missing required values left out."""
    accepted, _ = conform_table(t.order_headers, SCHEMAS["order_headers"],
                                REQUIRED["order_headers"])
    return accepted


def read_declared(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract with its declared schema (all columns nullable on read)."""
    schema = SCHEMAS[name]
    loose = schema.__class__([f.__class__(f.name, f.dataType, True) for f in schema.fields])
    return spark.read.format(fmt).schema(loose).load(f"{path.rstrip('/')}/{name}.{fmt}")


def conform_source_tables(spark: SparkSession, path: str, out_dir: str,
                          fmt: str = "parquet") -> DataFrame:
    """Conform the seven raw extracts, write them and their quarantine, and count rows.

    Each conformed table and the shared quarantine table replace those of an
    earlier run. Returns ``table_name, rows_read, rows_accepted,
    rows_quarantined``, counted from the written files.
    """
    out = out_dir.rstrip("/")
    counts = []
    rejects = []
    for name in SOURCE_TABLES:
        raw = read_declared(spark, path, name, fmt)
        accepted, quarantined = conform_table(raw, SCHEMAS[name], REQUIRED[name])
        written = write_table(accepted, f"{out}/conformed/{name}")
        rejects.append(quarantine_record(quarantined, name))
        counts.append(written.agg(F.count(F.lit(1)).alias("rows_accepted"))
                      .select(F.lit(name).alias("table_name"), "rows_accepted"))
    quarantine = write_table(reduce(DataFrame.unionByName, rejects), f"{out}/quarantine")
    q_counts = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    return (reduce(DataFrame.unionByName, counts)
            .join(q_counts, "table_name", "left")
            .select("table_name",
                    (F.col("rows_accepted") + F.coalesce("rows_quarantined", F.lit(0)))
                    .alias("rows_read"),
                    "rows_accepted",
                    F.coalesce("rows_quarantined", F.lit(0)).alias("rows_quarantined")))


def orphan_order_lines(t: Tables) -> DataFrame:
    """Order lines whose order is missing from the order headers, repeats kept."""
    return (t.order_details
            .join(t.order_headers.select("order_number"), "order_number", "left_anti")
            .select("order_number", "product_code", "quantity_ordered", "price_each",
                    "order_line_number"))


LINE_COLUMNS = ("order_number", "product_code", "quantity_ordered", "price_each",
                "order_line_number")


def _copies(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows of ``df`` with their number of ``copies``, NULLs counting as equal.

    Nearly all rows differ, so each task keeps those it gets; they are dealt by ``key`` into small parts first.
    """
    return in_parts(df, key).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_line_rows(t: Tables) -> DataFrame:
    """Order-line values that occur more than once, with their number of copies.

    Grouping treats NULLs as equal. The copies stay in every other job; this
    only reports them.
    """
    return _copies(t.order_details.select(*LINE_COLUMNS), "order_number").where(F.col("copies") > 1)


def _require_columns(t: Tables) -> None:
    for name in SOURCE_TABLES:
        have = set(t.get(name).columns)
        missing = [f.name for f in SCHEMAS[name].fields if not f.nullable and f.name not in have]
        if missing:
            raise ValueError(f"table {name} lacks required columns {missing}")


def _exists(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(key).distinct().withColumn(flag, F.lit(True))


def _repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows minus distinct rows, as one-row ``violations``."""
    return _copies(df, key).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("violations"))


def _checks(df: DataFrame, table: str, checks: dict[str, F.Column]) -> DataFrame:
    counted = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()])
    return counted.unpivot([], list(checks), "check_name", "violations").select(
        F.lit(table).alias("table_name"), "check_name", F.col("violations").cast("bigint"))


def data_quality_profile(t: Tables) -> DataFrame:
    """Rows breaking each integrity and cleanliness check, per table; zero counts listed.

    Raises ``ValueError`` when a table lacks a required column. Each table is
    scanned once for all of its row-level checks: the referenced keys are
    reduced to distinct key sets and left-joined as flags, and the counts are one
    aggregate. Repeated rows are counted by grouping on every column.
    """
    _require_columns(t)
    d, h, c, e, p = t.order_details, t.order_headers, t.customers, t.employees, t.payments
    lines = spread_join(d.join(_exists(h, "order_number", "has_header"), "order_number", "left"),
                        _exists(t.products, "product_code", "has_product"), "product_code", "order_number")
    line_checks = _checks(lines, "order_details", {
        "orphan_line": F.col("has_header").isNull(),
        "unknown_product": F.col("has_product").isNull(),
        "bad_quantity": F.col("quantity_ordered").isNull() | (F.col("quantity_ordered") <= 0),
    })
    line_repeats = _repeated_rows(d.select(*LINE_COLUMNS), "order_number").select(
        F.lit("order_details").alias("table_name"), F.lit("repeated_row").alias("check_name"),
        F.col("violations").cast("bigint"))
    known_customers = _exists(c, "customer_number", "has_customer")
    headers = (spread_join(h, known_customers, "customer_number", "order_number")
               .join(_exists(d, "order_number", "has_lines"), "order_number", "left"))
    header_checks = _checks(headers, "order_headers", {
        "unknown_customer": F.col("has_customer").isNull(),
        "no_lines": F.col("has_lines").isNull(),
        "ship_before_order": F.col("shipped_date") < F.col("order_date"),
        "null_status": F.col("status").isNull(),
    })
    reps = _exists(e.withColumnRenamed("employee_number", "sales_rep_employee_number"),
                   "sales_rep_employee_number", "has_rep")
    cust = c.join(reps, "sales_rep_employee_number", "left")
    customer_checks = _checks(cust, "customers", {
        "no_rep": F.col("sales_rep_employee_number").isNull(),
        "unknown_rep": F.col("sales_rep_employee_number").isNotNull() & F.col("has_rep").isNull(),
    })
    offices = _exists(t.offices.withColumnRenamed("office_code", "trimmed_office"),
                      "trimmed_office", "has_office")
    emp = (e.withColumn("trimmed_office", F.trim("office_code"))
           .join(offices, "trimmed_office", "left"))
    employee_checks = _checks(emp, "employees", {"unknown_office": F.col("has_office").isNull()})
    pays = spread_join(p, known_customers, "customer_number", "check_number")
    payment_checks = _checks(pays, "payments", {
        "unknown_customer": F.col("has_customer").isNull(),
        "bad_amount": F.col("amount").isNull() | (F.col("amount") <= 0),
    })
    payment_repeats = _repeated_rows(p.select(*SCHEMAS["payments"].fieldNames()), "check_number").select(
        F.lit("payments").alias("table_name"), F.lit("repeated_row").alias("check_name"),
        F.col("violations").cast("bigint"))
    parts = [line_checks, line_repeats, header_checks, customer_checks, employee_checks,
             payment_checks, payment_repeats]
    return reduce(DataFrame.unionByName, parts)


def write_quality_profile(t: Tables, out_dir: str) -> DataFrame:
    """Compute the quality profile and write it as a table, replacing an earlier run."""
    return write_table(data_quality_profile(t), f"{out_dir.rstrip('/')}/data_quality_profile")
