"""What differs between two states of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_KEY = ("artist_id", "market", "track_rank")


def row_differences(before: DataFrame, after: DataFrame, keys: Sequence[str], ignored: Sequence[str] = ()) -> DataFrame:
    """Keys whose rows differ, with both rows as structs ``before`` and ``after`` (null where there is none).

    ``change`` is ``added``, ``removed`` or ``changed``, and ``changed_columns``
    names the columns that differ, in the order of ``after``. Nulls equal each
    other, in keys too. Keys should be unique; of rows that share one the
    greatest counts. Both tables are shuffled once, together.
    """
    values = [c for c in after.columns if c not in (*keys, *ignored)]
    both = before.select(*keys, F.struct(*values).alias("before")).unionByName(
        after.select(*keys, F.struct(*values).alias("after")), allowMissingColumns=True)
    pairs = both.groupBy(*keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    differing = F.array_compact(F.array(*(
        F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.lit(c)) for c in values)))
    none = F.array().cast("array<string>")
    return pairs.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *keys, change.alias("change"), F.when(change == "changed", differing).otherwise(none).alias("changed_columns"),
        "before", "after")


def catalog_difference(before: DataFrame, after: DataFrame) -> DataFrame:
    """Top-track places added, removed or altered between two catalogs; which run found a row doesn't matter."""
    return row_differences(before, after, CATALOG_KEY, ["run_id"]).select(
        *CATALOG_KEY, "change", "changed_columns", F.col("before.track_id").alias("track_id_before"),
        F.col("after.track_id").alias("track_id_after"))
