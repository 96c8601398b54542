"""The order-to-cash tables: operational tables, the order change feed, remittances and payment terms.

``Tables`` is the one argument every report takes. It opens a table when a report
first asks for it, as a lazy DataFrame, so a report reads only the columns and rows it needs: Catalyst prunes the
Parquet scans and pushes filters into them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in cols])


S, L, I, D = StringType(), LongType(), IntegerType(), DateType()
MONEY10, MONEY12 = DecimalType(10, 2), DecimalType(12, 2)

# Declared schema of each source table; the flag says whether NULL is allowed.
SCHEMAS: dict[str, StructType] = {
    "offices": _schema(
        ("office_code", S, False), ("city", S, False), ("phone", S, False),
        ("address_line1", S, False), ("address_line2", S, True), ("state", S, True),
        ("country", S, False), ("postal_code", S, False), ("territory", S, True)),
    "employees": _schema(
        ("employee_number", L, False), ("last_name", S, False), ("first_name", S, False),
        ("extension", S, False), ("email", S, False), ("office_code", S, False),
        ("reports_to", L, True), ("job_title", S, False)),
    "customers": _schema(
        ("customer_number", L, False), ("customer_name", S, False),
        ("contact_last_name", S, False), ("contact_first_name", S, False),
        ("phone", S, False), ("address_line1", S, False), ("address_line2", S, True),
        ("city", S, False), ("state", S, True), ("postal_code", S, True),
        ("country", S, True), ("sales_rep_employee_number", L, True),
        ("credit_limit", MONEY10, False)),
    "products": _schema(
        ("product_code", S, False), ("product_name", S, False), ("product_line", S, False),
        ("product_scale", S, False), ("product_vendor", S, False),
        ("product_description", S, True), ("quantity_in_stock", I, False),
        ("buy_price", MONEY10, False), ("msrp", MONEY10, False)),
    "order_headers": _schema(
        ("order_number", L, False), ("order_date", D, False), ("required_date", D, False),
        ("shipped_date", D, True), ("status", S, True), ("comments", S, True),
        ("customer_number", L, False)),
    "order_details": _schema(
        ("order_number", L, False), ("product_code", S, False),
        ("quantity_ordered", I, False), ("price_each", MONEY10, False),
        ("order_line_number", ShortType(), False)),
    "payments": _schema(
        ("customer_number", L, False), ("check_number", S, False),
        ("payment_date", D, False), ("amount", MONEY12, False)),
    "order_changes": _schema(
        ("change_id", L, False), ("order_number", L, False), ("op", S, False),
        ("changed_at", TimestampType(), False), ("received_at", TimestampType(), False),
        ("customer_number", L, False), ("order_date", D, False),
        ("required_date", D, False), ("shipped_date", D, True), ("status", S, True),
        ("comments", S, True)),
    "remittances": _schema(
        ("customer_number", L, False), ("check_number", S, False), ("order_number", L, False),
        ("applied_amount", MONEY12, False)),
    "customer_terms": _schema(("customer_number", L, False), ("terms_days", I, True)),
}

# Key columns of the tables whose rows are unique by key.
KEYS: dict[str, tuple[str, ...]] = {
    "offices": ("office_code",),
    "employees": ("employee_number",),
    "customers": ("customer_number",),
    "products": ("product_code",),
    "order_headers": ("order_number",),
}

# Tables of narrow rows that compress well: Spark takes millions of rows for a few megabytes and would
# broadcast them through the driver. Joins hash them in parts instead.
SHUFFLED = ("customers",)

SOURCE_TABLES = ("offices", "employees", "customers", "products",
                 "order_headers", "order_details", "payments")


class Tables:
    """The tables as attributes, such as ``t.payments``; each is opened when first used.

    ``order_line_totals`` may hold precomputed totals per order (order_number,
    revenue, line_count); reports then start from it instead of the lines.
    """

    order_line_totals: DataFrame | None = None

    def __init__(self, open_table: Callable[[str], DataFrame], **frames: DataFrame) -> None:
        self._open_table = open_table
        self.__dict__.update(frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = self._open_table(name)
        self.__dict__[name] = table.hint("shuffle_hash") if name in SHUFFLED else table
        return self.__dict__[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_table(self, name: str, df: DataFrame) -> Tables:
        """The same tables with ``df`` in place of one."""
        frames = {k: v for k, v in self.__dict__.items() if k != "_open_table"}
        return Tables(self._open_table, **{**frames, name: df})


def read_tables(spark: SparkSession, path: str, fmt: str = "parquet", declared: bool = True) -> Tables:
    """The tables stored as ``{path}/{name}.{fmt}``; see :func:`read_table`."""
    return Tables(lambda name: read_table(spark, path, name, fmt, declared))


def read_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet", declared: bool = True) -> DataFrame:
    """Read one table stored as ``{path}/{name}.{fmt}`` with its declared schema, else with the columns the files have.

    With the declared schema a column that the files lack reads as NULL; checks of
    raw extracts therefore look at the files' own columns.
    """
    reader = spark.read.format(fmt)
    return (reader.schema(SCHEMAS[name]) if declared else reader).load(f"{path.rstrip('/')}/{name}.{fmt}")
