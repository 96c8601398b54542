"""Extracting the operational tables into the cluster.

The distributor's tables live in a relational database. ``jdbc_source``
reads them in parallel: a table with a numeric key is split into
``partitions`` key ranges, each read by its own task, so no single
connection moves a whole large table. ``file_source`` reads the same tables
from files, for extracts that were already exported. ``land_tables`` writes
what a source yields into the cluster's landing folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashlane.sources.storage import write_table
from cashlane.sources.tables import SCHEMAS, SOURCE_TABLES

# Numeric key used to split each large table into parallel JDBC reads.
SPLIT_KEYS = {
    "customers": "customer_number",
    "order_headers": "order_number",
    "order_details": "order_number",
    "payments": "customer_number",
    "employees": "employee_number",
}

TableReader = Callable[[str], DataFrame]


def jdbc_source(spark: SparkSession, url: str, properties: dict[str, str],
                partitions: int = 64, names: dict[str, str] | None = None) -> TableReader:
    """A reader of the source tables over JDBC, split by key ranges.

    ``names`` maps our table names to the database's (default: the same).
    The key bounds come from a one-row ``min``/``max`` query per table.
    """
    names = names or {}

    def read(name: str) -> DataFrame:
        table = names.get(name, name)
        key = SPLIT_KEYS.get(name)
        if key is None:
            return spark.read.jdbc(url, table, properties=properties)
        bounds = spark.read.jdbc(
            url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
            properties=properties).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=properties)
        return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]),
                               upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                               properties=properties)

    return read


def file_source(spark: SparkSession, path: str, fmt: str = "parquet") -> TableReader:
    """A reader of the source tables stored as ``{path}/{name}.{fmt}``."""
    def read(name: str) -> DataFrame:
        return spark.read.format(fmt).load(f"{path.rstrip('/')}/{name}.{fmt}")
    return read


def land_tables(read: TableReader, out_dir: str) -> DataFrame:
    """Copy the seven source tables into ``out_dir``, typed as declared; return row counts.

    Columns are cast to the declared schema so that every later job sees
    the same types whatever the source database used. Each landed table
    replaces the one of an earlier run.
    """
    counts = []
    for name in SOURCE_TABLES:
        df = read(name)
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                            for f in SCHEMAS[name].fields])
        landed = write_table(typed, f"{out_dir.rstrip('/')}/{name}")
        counts.append(landed.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return reduce(DataFrame.unionByName, counts)
