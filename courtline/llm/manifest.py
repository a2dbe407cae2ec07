"""Merkle manifests: one digest that stands for a whole dataset, and a short witness for each of its rows.

The rows of each source are the leaves of a tree, in order of their ids, and the
roots of all sources are the leaves of one more tree.  Every three neighbouring
nodes become one node, until one is left.  A row's witness holds the siblings on
its way up: with it, the row alone is enough to compute the root again.

A tree grows by appending.  Each new leaf joins the open subtree at the end, with
an empty witness; whenever a run of siblings is complete, the witnesses below
them are extended.  Appending is dealt out in blocks that hold whole subtrees, so
a source of any size spreads over many tasks.  The blocks' roots are then
appended in the same way, and extend the witnesses of their blocks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.session import new_work_folder

FAN_OUT = 3
SIBLINGS = pa.struct([("before", pa.string()), ("after", pa.string())])


def row_digest(*columns: Column) -> Column:
    """The SHA-256 digest of a row's values: each is written as its length in bytes, a colon and its text; null as a hyphen."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(digest: Column, witness: Column) -> Column:
    """The root that follows from a leaf's digest and its witness."""
    return F.aggregate(witness, digest, lambda node, run: F.sha2(F.concat(run["before"], node, run["after"]), 256))


class OpenTree:
    """A tree that grows by appended leaves and keeps a witness for each of them."""

    def __init__(self):
        # Of each level, the nodes whose run is not complete yet, as digest and number of the first leaf below.
        self.open: list[list[tuple[str, int]]] = [[]]
        self.witnesses: list[list[tuple[str, str]]] = []

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._add(0, digest, len(self.witnesses) - 1)

    def _add(self, level: int, digest: str, first: int) -> None:
        if level == len(self.open):
            self.open.append([])
        self.open[level].append((digest, first))
        if len(self.open[level]) == FAN_OUT:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in run]
        ends = [first for _, first in run[1:]] + [len(self.witnesses)]
        for at, ((_, first), end) in enumerate(zip(run, ends)):
            siblings = ("".join(digests[:at]), "".join(digests[at + 1 :]))
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self._add(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1])

    def close(self, height: int) -> str:
        """Completes all runs below ``height``, whatever their length, and returns the only node there."""
        for level in range(height):
            if self.open[level]:
                self._complete(level)
        ((root, _),) = self.open[height]
        return root


def append_block(block: pa.Table, levels: int) -> pa.Table:
    """Appends the leaves of one block, and adds their witnesses and the block's root."""
    block = block.sort_by("place")
    tree, size = OpenTree(), block["size"][0].as_py()
    for digest in block["digest"].to_pylist():
        tree.append(digest)
    # A tree that fits a block is only as high as it must be.
    height = next((h for h in range(levels) if FAN_OUT**h >= size), levels)
    root = pa.array([tree.close(height)] * len(block), pa.string())
    witnesses = pa.array(tree.witnesses, pa.list_(SIBLINGS))
    return block.drop_columns(["block"]).append_column("top", root).append_column("witness", witnesses)


def grow_trees(spark: SparkSession, leaves: DataFrame, folder: str, levels: int) -> DataFrame:
    """Adds top (the root of its tree) and witness to every leaf.

    ``leaves`` has tree (its name), size (how many leaves that has), place (from
    0) and digest.  A block has 3 to the power of ``levels`` leaves.
    """
    per_block = FAN_OUT**levels
    block = F.floor(F.col("place") / per_block).alias("block")
    schema = leaves.schema.simpleString()[len("struct<") : -1]
    schema = f"{schema},top:string,witness:array<struct<before:string,after:string>>"
    blocks = leaves.select("*", block).groupBy("tree", "block")
    blocks.applyInArrow(lambda rows: append_block(rows, levels), schema).write.parquet(f"{folder}/leaves")
    grown = spark.read.parquet(f"{folder}/leaves")
    roots = grown.where(F.col("place") % per_block == 0).select(
        "tree", F.ceil(F.col("size") / per_block).alias("size"), block.alias("place"), F.col("top").alias("digest")
    )
    if roots.where("size > 1").isEmpty():
        return grown
    above = grow_trees(spark, roots, f"{folder}/blocks", levels).select(
        "tree", F.col("place").alias("block"), F.col("top").alias("root"), F.col("witness").alias("more")
    )
    joined = grown.select("*", block).join(above, ["tree", "block"])
    return joined.select(*leaves.columns, F.col("root").alias("top"), F.concat("witness", "more").alias("witness"))


def number_leaves(spark: SparkSession, leaves: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Adds place (from 0) and size to ``leaves``, which has tree: the rows' order within it and its number of rows.

    The rows are sorted by range partitions, which are written and then counted,
    so that no task sees more than its own part of a tree.
    """
    keys = ["tree", *order]
    leaves.repartitionByRange(*keys).withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/sorted")
    parts = spark.read.parquet(f"{folder}/sorted")
    whole = Window.partitionBy("tree").orderBy("part")
    counts = (
        parts.groupBy("tree", "part")
        .count()
        .select(
            "tree",
            "part",
            (F.sum("count").over(whole.rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")).alias("before"),
            F.sum("count").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("size"),
        )
    )
    within = F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1
    placed = parts.withColumn("within", within).join(counts, ["tree", "part"])
    return placed.select(*leaves.columns, (F.col("before") + F.col("within")).alias("place"), "size")


def build_manifest(
    spark: SparkSession, rows: DataFrame, id_column: str, source_column: str, columns: list[str], block_levels: int = 8
) -> DataFrame:
    """One row per row of ``rows``: its id and source, leaf (its digest), subroot, root and witness.

    A leaf is the ``row_digest`` of ``columns``.  The trees of the sources come
    in the byte order of their names, a null source first; their leaves in the
    order of the ids, null ids first, and repeated ids in the order of their
    digests.  ``witness`` lists, from the leaf up to the root, the digests of the
    siblings before and after the node; it is empty for a table of one row.
    Nulls, empty and very long values count as they are.  Repeated rows have a
    leaf each; an empty table gives an empty manifest.  ``block_levels`` bounds
    the work of one task (8: 6,561 leaves) and never changes the result.
    """
    folder = new_work_folder(spark, "manifest")
    # A letter before each name keeps a null source apart from an empty one, and first.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source_column).cast("string")), F.lit(""))
    rows.select(
        F.struct(F.col(id_column).alias("id"), F.col(source_column).alias("source")).alias("row"),
        tree.alias("tree"),
        row_digest(*[F.col(c) for c in columns]).alias("digest"),
    ).write.parquet(f"{folder}/digests")
    leaves = number_leaves(spark, spark.read.parquet(f"{folder}/digests"), ["row.id", "digest"], f"{folder}/rows")
    grown = grow_trees(spark, leaves, f"{folder}/rows", block_levels)

    subroots = grown.where("place = 0").select(
        F.lit("").alias("tree"), F.struct("tree").alias("row"), F.col("top").alias("digest")
    )
    subroots = number_leaves(spark, subroots, ["row.tree"], f"{folder}/sources")
    above = grow_trees(spark, subroots, f"{folder}/sources", block_levels).select(
        F.col("row.tree").alias("tree"), F.col("top").alias("root"), F.col("witness").alias("more")
    )
    return grown.join(above, "tree").select(
        F.col("row.id").alias(id_column),
        F.col("row.source").alias(source_column),
        F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"),
        "root",
        F.concat("witness", "more").alias("witness"),
    )


def verify_rows(manifest: DataFrame, rows: DataFrame, id_column: str, columns: list[str]) -> DataFrame:
    """Adds folded_root and verified to ``manifest``: the root that each row gives as it is now, and whether it is unchanged.

    ``rows`` holds the rows of today, and ``columns`` are those of
    ``build_manifest``.  A row that is gone has a null folded_root and is not
    verified.  Rows that share an id are compared in the order of their digests.
    Rows that the manifest doesn't know are not reported; they show when a new
    manifest has another root.
    """
    now = rows.select(F.col(id_column).alias("now_id"), row_digest(*[F.col(c) for c in columns]).alias("now"))
    now = now.withColumn("now_copy", F.row_number().over(Window.partitionBy("now_id").orderBy("now")))
    copy = F.row_number().over(Window.partitionBy(id_column).orderBy("leaf"))
    same = F.col(id_column).eqNullSafe(F.col("now_id")) & (F.col("copy") == F.col("now_copy"))
    folded = manifest.withColumn("copy", copy).join(now, same, "left").select(
        *manifest.columns, F.when(F.col("now").isNotNull(), fold(F.col("now"), F.col("witness"))).alias("folded_root")
    )
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
