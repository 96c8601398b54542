"""Where jobs write their tables.

Written tables go under a shared folder the cluster names: the session's
``cashlane.output.dir`` if set, else ``spark.checkpoint.dir``. A session with
neither falls back to its SQL warehouse folder, which is where the cluster
keeps managed tables. Nothing is ever written to a machine-local temp folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_KEY = "cashlane.output.dir"


def _setting(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; set from the warehouse folder only when unset."""
    root = _setting(spark, "spark.checkpoint.dir")
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder that holds the tables jobs write."""
    root = _setting(spark, OUTPUT_KEY)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/cashlane"


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing an earlier run, and return it read back.

    Overwrite makes a rerun replace the table instead of appending to it.
    Reading the written files back cuts the lineage for later steps.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.parquet(path)
