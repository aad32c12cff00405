"""A keyed table maintained by a stream, without a transactional table format.

Each micro-batch writes the rows it changed into its own ``batch_id=N``
folder, replacing that folder if the batch is replayed after a failure, so
the write is idempotent. The current table is, per key, the row of the
greatest batch id. ``compact`` folds the log into one snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Replace the folder of micro-batch ``batch_id`` with ``df``."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{path.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def read_log(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH_COL} bigint")
    return reader.parquet(path)


def read_current(spark: SparkSession, path: str, keys: list[str], schema: str,
                 max_batch: int | None = None, only: Column | None = None) -> DataFrame:
    """Per key, the row written by the latest micro-batch (null keys compare equal).

    With ``max_batch`` the table is read as of that micro-batch; ``only`` limits it to some keys.
    """
    log = read_log(spark, path, schema)
    if max_batch is not None:
        log = log.where(F.col(BATCH_COL) <= max_batch)
    if only is not None:
        log = log.where(only)
    values = [c for c in log.columns if c not in keys and c != BATCH_COL]
    latest = log.groupBy(*keys).agg(F.max(F.struct(BATCH_COL, *values)).alias("r"))
    return latest.select(*keys, *[F.col("r")[c].alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: list[str], schema: str, out: str) -> None:
    """Fold the log into a single snapshot table at ``out``."""
    read_current(spark, path, keys, schema).write.mode("overwrite").parquet(out)
