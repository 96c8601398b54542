"""Conforming raw extracts to declared schemas.

Raw extracts arrive with padded text, blank strings standing for missing
values, loosely named columns and the odd row missing a required value. A
conformed table has the declared column names and types, trimmed text with
blanks turned into NULL, and only rows that carry every required value; the
other rows go to a quarantine output with the names of the columns that
failed. Rows are never deduplicated: equal order lines or payments can be
genuine.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Characters removed from both ends of text values: space, tab, newline,
# carriage return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"

# Columns that must be present for a row to be accepted, per source table.
REQUIRED: dict[str, tuple[str, ...]] = {
    "offices": ("office_code", "city"),
    "employees": ("employee_number", "last_name", "first_name", "office_code", "job_title"),
    "customers": ("customer_number", "customer_name"),
    "products": ("product_code", "product_name", "product_line", "product_vendor",
                 "quantity_in_stock", "buy_price"),
    "order_headers": ("order_number", "customer_number", "order_date", "required_date"),
    "order_details": ("order_number", "product_code", "quantity_ordered", "price_each"),
    "payments": ("customer_number", "payment_date", "amount"),
}


def _key(name: str) -> str:
    return re.sub(r"[_\s]", "", name).lower()


def clean_text(col: Column) -> Column:
    """Trim white space from both ends; an empty result becomes NULL."""
    trimmed = F.trim(col, F.lit(WHITE_SPACE))
    return F.when(trimmed != "", trimmed)


def conform_columns(raw: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns from ``raw``, matched ignoring case and underscores.

    Text is cleaned with :func:`clean_text`; other values are cast with
    ``try_cast``, so a malformed value becomes NULL instead of failing the
    job. A schema column absent from ``raw`` raises ``ValueError``.
    """
    by_key = {_key(c): c for c in raw.columns}
    cols = []
    for field in schema.fields:
        src = by_key.get(_key(field.name))
        if src is None:
            raise ValueError(f"column {field.name!r} is missing from the input")
        value = F.col(f"`{src}`")
        if isinstance(field.dataType, StringType):
            value = clean_text(value.cast("string"))
        elif raw.schema[src].dataType != field.dataType:
            value = value.try_cast(field.dataType)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def _failed_columns(required: tuple[str, ...]) -> Column:
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def conform_table(raw: DataFrame, schema: StructType,
                  required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Conform ``raw`` to ``schema``; return ``(accepted, quarantined)``.

    ``quarantined`` holds the rejected rows, conformed, with a
    ``failed_columns`` text naming the required columns that were NULL.
    """
    conformed = conform_columns(raw, schema)
    ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in required], F.lit(True))
    accepted = conformed.where(ok)
    quarantined = (conformed.where(~ok)
                   .withColumn("failed_columns", _failed_columns(required)))
    return accepted, quarantined


def quarantine_record(quarantined: DataFrame, table_name: str) -> DataFrame:
    """Quarantined rows in one shape for every table: table, failed columns and the row as JSON."""
    data = [c for c in quarantined.columns if c != "failed_columns"]
    return quarantined.select(F.lit(table_name).alias("table_name"), "failed_columns",
                              F.to_json(F.struct(*data)).alias("row_json"))
