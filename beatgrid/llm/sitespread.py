"""Remove lines that many sites share.

A line's spread is the number of distinct sites that have it. Sketches of the
sites merge by aggregation, so a line that is everywhere never gathers its
sites in one task; only lines near the limit are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatgrid.session import fresh_folder


def spread_lines(lines: DataFrame, margin: float = 0.25, precision: int = 10, parts: int = 16) -> DataFrame:
    """The hashes, in ``line``, of lines on enough sites, with ``sites`` as counted or estimated.

    ``lines`` has columns ``line``, ``site`` and ``least``, the number of sites
    that is enough for the line. A line with fewer copies can't be on so many
    sites and needs no sketch. A sketch of ``2**precision`` registers is wrong
    by about 3 %; lines whose estimate is within ``margin`` of the limit get an
    exact count. The copies of a line are dealt to ``parts`` tasks, whose
    sketches are then merged.
    """
    named = lines.where(F.col("site").isNotNull())
    dealt = named.withColumn("part", F.pmod(F.monotonically_increasing_id(), F.lit(parts)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    common = named.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.max("least").alias("least")).where("n >= least")
    sketches = dealt.drop("least").join(common.select("line", "least", every), ["line", "part"]).groupBy("line", "part", "least").agg(
        F.hll_sketch_agg("site", precision).alias("sketch"))
    estimates = sketches.groupBy("line", "least").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sites"))
    near = F.abs(F.col("sites") - F.col("least")) <= F.greatest(F.lit(2.0), margin * F.col("least"))
    sure = estimates.where(~near & (F.col("sites") >= F.col("least"))).select("line", "sites")
    close = dealt.drop("least").join(estimates.where(near).select("line", "least", every), ["line", "part"])
    exact = close.groupBy("line", "part", "least", "site").count().groupBy("line", "least", "site").count().groupBy("line", "least").agg(
        F.count(F.lit(1)).alias("sites")).where(F.col("sites") >= F.col("least")).select("line", "sites")
    return sure.unionByName(exact)


def drop_spread_lines(docs: DataFrame, site: str = "source", text: str = "text", least_sites: int = 8,
                      short: int = 20, times: int = 4) -> DataFrame:
    """The documents without lines that at least ``least_sites`` sites have.

    Lines count as equal without the white space around them. Plain short
    sentences recur by chance, so lines of less than ``short`` characters must
    be on ``times`` as many sites. Blank lines stay. A null site
    is none. ``docs`` becomes the struct ``doc``, with ``cleaned``, ``n_lines``
    and ``n_removed``; a null text stays null and has no lines.
    """
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "site_lines")
    docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")).write.option(
        "compression", "zstd").parquet(folder)  # row numbers must not change between the reads
    staged = spark.read.parquet(folder)
    own = F.col(f"doc.`{text}`")
    lines = staged.select("row", F.col(f"doc.`{site}`").alias("site"), F.posexplode(F.split(own, "\n")).alias("place", "value"))
    lines = lines.withColumn("value", F.btrim("value", F.lit(" \t\n\v\f\r"))).where("value != ''")
    least = F.when(F.length("value") < short, least_sites * times).otherwise(least_sites)
    hashed = lines.select("row", "site", "place", F.xxhash64("value").alias("line"), least.alias("least"))
    found = fresh_folder(spark, "spread_lines")
    spread_lines(hashed.select("line", "site", "least")).write.parquet(found)
    places = hashed.join(spark.read.parquet(found).select("line"), "line").groupBy("row").agg(
        F.collect_set("place").alias("places"))
    joined = staged.join(places, "row", "left")
    kept = F.filter(F.split(own, "\n"), lambda x, k: ~F.array_contains("places", k))
    return joined.select(
        "doc", F.when(F.col("places").isNull(), own).otherwise(F.array_join(kept, "\n")).alias("cleaned"),
        F.coalesce(F.size(F.split(own, "\n")), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("bigint").alias("n_removed"))
