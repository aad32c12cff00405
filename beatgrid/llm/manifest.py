"""A Merkle manifest: one digest for a whole dataset, and a proof for each of its rows.

The rows of each group, in order, are the leaves of a tree. A node stands for a
run of ``FANOUT`` neighbours, and every level is a self-join: the first node of
a run, slot zero, is joined with its siblings by their places, which follow from
its own, and emits their parent. The roots of the groups are the leaves of one
more tree in the same way. A proof holds the siblings on the way up to the root,
so a row can be checked without reading any other.

Texts are hashed where they are read; only digests travel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatgrid.session import fresh_folder

FANOUT = 16
#: What the proof of a node has for one level: digests of the siblings before and after it, joined.
_STEP = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row, in hexadecimal digits: each value with its length in bytes, or ``-`` for null."""
    texts = (v.cast("string") for v in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = fresh_folder(frame.sparkSession, "manifest", name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """The rows with their ``place`` in the group, from 0, and the group's ``size``; stored.

    Rows are sorted over all partitions. Counts of each partition's groups give
    the places, so a group that fills most of the table is spread like any other.
    """
    by = [group, *order]
    spot = F.monotonically_increasing_id()
    sorted_rows = _stored(rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("spot", spot), "sorted")
    split = sorted_rows.withColumn("part", F.shiftright("spot", 33))
    counts = split.groupBy(group, "part").agg(F.min("spot").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n")
    bases = counts.select(group, "part", (before - F.col("first")).alias("base"), F.sum("n").over(whole).alias("size"))
    return _stored(split.join(bases, [group, "part"]).select(
        *rows.columns, (F.col("spot") + F.col("base")).alias("place"), "size"), "numbered")


def parents(nodes: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The next level: ``place``, ``size`` and ``digest``, with the digests of the children as ``run``.

    ``nodes`` has the columns ``tree``, ``place``, ``size`` and ``digest``.
    """
    places = F.sequence("place", F.least(F.col("place") + fanout, F.col("size")) - 1)
    asked = nodes.where(F.col("place") % fanout == 0).select(
        "tree", "size", F.col("place").alias("first"), F.explode(places).alias("place"))
    runs = asked.join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "size", "first").agg(
        F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("run"))
    return runs.select("tree", (F.col("first") / fanout).cast("bigint").alias("place"),
                       F.ceil(F.col("size") / fanout).alias("size"), F.sha2(F.array_join("run.digest", ""), 256).alias("digest"),
                       F.col("run.digest").alias("run"))


def levels(leaves: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """All levels above the leaves, each stored; trees end where one node is left."""
    found, nodes = [], leaves.select("tree", "place", "size", "digest")
    most = leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        found.append(_stored(parents(nodes.where("size > 1"), fanout), f"level_{len(found) + 1}"))
        nodes, most = found[-1].drop("run"), -(-most // fanout)
    return found


def with_step(children: DataFrame, above: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The children with the ``proof`` of their own level put before that of their parent, and its ``root``.

    ``above`` has ``tree``, ``place``, ``run``, ``proof`` and ``root`` of the parents.
    """
    slot = (F.col("place") % fanout).cast("int")
    own = F.struct(F.array_join(F.slice("family", 1, slot), "").alias("before"),
                   F.array_join(F.slice("family", slot + 2, fanout), "").alias("after"))
    up = above.select("tree", F.col("place").alias("up"), F.col("run").alias("family"), F.col("proof").alias("rest"), "root")
    joined = children.withColumn("up", F.floor(F.col("place") / fanout)).join(up, ["tree", "up"])
    return joined.select(*children.columns, F.concat(F.array(own), "rest").alias("proof"), "root")


def proofs(leaves: DataFrame, found: list[DataFrame], tops: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """The leaves with their ``proof`` and ``root``, passed down from level to level.

    ``tops`` has the ``proof`` and the digest ``root`` of each tree's root by ``tree``.
    """
    def ended(nodes: DataFrame) -> DataFrame:
        return nodes.where("size = 1").join(tops, "tree")

    above = None
    for level in reversed(found):
        done = ended(level)
        above = done if above is None else done.unionByName(with_step(level.where("size > 1"), above, fanout))
    alone = ended(leaves)
    return alone if above is None else alone.unionByName(with_step(leaves.where("size > 1"), above, fanout))


def roots(leaves: DataFrame, found: list[DataFrame]) -> DataFrame:
    """The root of each tree."""
    ends = [nodes.where("size = 1").select("tree", "digest") for nodes in (leaves, *found)]
    for more in ends[1:]:
        ends[0] = ends[0].unionByName(more)
    return ends[0]


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The digest of all siblings in a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def build_manifest(rows: DataFrame, group: str, key: str, digest: str, fanout: int = FANOUT) -> DataFrame:
    """The rows with ``subroot``, ``root`` and ``proof``.

    ``digest`` is a column with the digest of each row (see ``row_digest``).
    Rows are in order of the key within their group, null first and equal keys
    by digest; groups are in the order of their names, null first. A table
    without rows has no root and gives no rows. The names ``subroot``,
    ``root`` and ``proof`` must be free.
    """
    tree = F.when(F.col(group).isNull(), "").otherwise(F.concat(F.lit("="), F.col(group).cast("string")))
    leaves = numbered(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                  F.struct("*").alias("row")), "tree", "key", "digest")
    found = levels(leaves, fanout)
    tops = numbered(roots(leaves, found).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", "name")
    over = levels(tops, fanout)
    top = roots(tops, over).select("tree", F.lit([]).cast(_STEP).alias("proof"), F.col("digest").alias("root"))
    ends = _stored(proofs(tops, over, top, fanout).select(
        F.col("name").alias("tree"), "proof", F.col("digest").alias("root")), "roots")
    return proofs(leaves, found, ends, fanout).select(
        "row.*", F.col("root").alias("subroot"), top.select("root").scalar().alias("root"), "proof")
