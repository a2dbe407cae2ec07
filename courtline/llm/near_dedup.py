"""Near-duplicate documents by SetSketch registers.

A document is its set of word shingles.  Its sketch keeps, for each of many
hash functions, the logarithm of the smallest hash as a small whole number.
Registers of two sets agree about as often as the sets overlap.  So documents
that share a band of registers are candidates; the counts of larger, smaller
and equal registers give a likelihood for their similarity, which rules most
false candidates out; and the rest are compared on their full sets.

Large groups of copies are linked at a cost that follows their size.  Equal sets
are reduced to one row first.  In every bucket of a band, all members are first
compared with two centres: the member that shares most buckets with others, which
is the text that the others are edits of, and a random one.  As similar texts share
many buckets, each text meets many random ones of its own kind.  Only members that
are still in different groups then are compared with each other, all of them, in
blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.shingles import mix, pieces, shingle_sets
from courtline.session import new_work_folder

REGISTERS, BANDS = 128, 32
# A register is the number of steps of this ratio by which the smallest hash lies below 1 / RATE.
RATIO, RATE = 1.02, 20.0
# Up to so many ids (about 100 MB) are sent to all executors.
BROADCAST_NODES = 6_000_000
# Up to so many shingles are compared with as many others in one block; each set counts as 1,000 more.
BLOCK_SHINGLES = 1_000_000
FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set; the registers of a union are the larger ones of its parts."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = (shingles[None, start : start + 4096] * FACTORS[:, None]).min(1)
        smallest = np.minimum(smallest, part)
    uniform = ((smallest >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
    steps = 1 - np.log(-np.log1p(-uniform) / RATE) / np.log(RATIO)
    return np.clip(steps, 0, 65535).astype("<u2")


def may_reach(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray, similarity: float) -> np.ndarray:
    """Whether pairs of sketches could belong to sets of the given similarity.

    ``n`` and ``m`` are the sizes of the sets.  The likelihood of a similarity
    follows from the numbers of larger, smaller and equal registers; a pair is
    ruled out when its best similarity is lower and over a million times likelier.
    """
    larger, smaller = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    u, v = (n / (n + m))[:, None], (m / (n + m))[:, None]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log(1 - np.clip(x, 1e-9, 1) * (RATIO - 1) / RATIO) / np.log(RATIO)

    def likelihood(j: np.ndarray) -> np.ndarray:
        up, down = chance(u - v * j), chance(v - u * j)
        equal = np.maximum(1 - up - down, 1e-9)
        return larger * np.log(up) + smaller * np.log(down) + (REGISTERS - larger - smaller) * np.log(equal)

    lower = likelihood(np.linspace(0, similarity, 33)[None, :-1]).max(1)
    return lower - likelihood(np.array([[similarity]]))[:, 0] < np.log(1e6)


def _sketches(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the set) and registers of each document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece.column("text"), words)
                columns = [
                    piece.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_key", "registers"])

    return docs.mapInArrow(read, "doc_id long, n_shingles long, set_key binary, registers binary")


def _bucket_pairs(sets: DataFrame, folder: str) -> DataFrame:
    """node and centre: each set with the two centres of every bucket that it shares with others."""
    spark, width = sets.sparkSession, 2 * REGISTERS // BANDS
    band = sets.select("node", "n_shingles", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"))
    key = F.expr(f"xxhash64(band, substring(registers, band * {width} + 1, {width}))").alias("bucket")
    buckets = band.select("node", "n_shingles", "band", key)
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    buckets.join(shared, "bucket").write.parquet(f"{folder}/buckets")
    members = spark.read.parquet(f"{folder}/buckets")
    standing = members.groupBy("node").agg(F.sum("members").alias("standing"))
    first = F.max(F.struct("standing", (-F.col("node")).alias("minus_node")))
    by_chance = F.min(F.struct(F.xxhash64("bucket", "node").alias("order"), "node"))["node"]
    centres = (
        members.join(standing, "node")
        .groupBy("bucket")
        .agg(F.array_distinct(F.array(-first["minus_node"], by_chance)).alias("centres"))
        .select("bucket", F.explode("centres").alias("centre"))
    )
    return members.join(centres, "bucket").where("node != centre").select("node", "centre").distinct()


def _likely(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose registers don't rule the similarity out."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                    for c in ("registers", "c_registers")
                )
                sizes = [batch.column(c).to_numpy().astype(float) for c in ("n_shingles", "c_shingles")]
                likely = may_reach(left, right, *sizes, similarity)
                yield batch.select(["node", "centre"]).filter(pa.array(likely))

    centres = sets.select(
        F.col("node").alias("centre"), F.col("registers").alias("c_registers"), F.col("n_shingles").alias("c_shingles")
    )
    # Sets whose sizes differ too much can't be similar.
    fits = F.least("n_shingles", "c_shingles") >= similarity * F.greatest("n_shingles", "c_shingles") - 1e-6
    both = pairs.join(sets, "node").join(centres, "centre").where(fits)
    columns = ["node", "centre", "registers", "c_registers", "n_shingles", "c_shingles"]
    return both.select(columns).mapInArrow(estimate, "node long, centre long")


def _texts(nodes: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """node and text of the given nodes."""
    nodes.distinct().write.parquet(f"{folder}/nodes")
    nodes = docs.sparkSession.read.parquet(f"{folder}/nodes")
    if nodes.count() <= BROADCAST_NODES:  # then the texts of all others need not be shuffled
        nodes = F.broadcast(nodes)
    docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node", "left_semi").write.parquet(f"{folder}/texts")
    return docs.sparkSession.read.parquet(f"{folder}/texts")


def _verified(pairs: DataFrame, docs: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch):
                linked = []
                for a, b in zip(shingle_sets(piece.column("text"), words), shingle_sets(piece.column("c_text"), words)):
                    common = len(a) + len(b) - len(np.union1d(a, b))
                    linked.append(100 * common >= percent * (len(a) + len(b) - common))
                yield piece.select(["node", "centre"]).filter(pa.array(linked, pa.bool_()))

    texts = _texts(pairs.select("node").union(pairs.select("centre")), docs, folder)
    centres = texts.select(F.col("node").alias("centre"), F.col("text").alias("c_text"))
    both = pairs.join(texts, "node").join(centres, "centre").select("node", "centre", "text", "c_text")
    return both.mapInArrow(compare, "node long, centre long")


def connected(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """node and root, the smallest node that it is connected with, for all nodes of ``edges`` but the roots.

    Each round links a node's larger neighbours to its smallest one, then the
    smaller neighbours; the number of rounds grows with the logarithm of the
    longest path.  ``edges`` has node and centre.
    """

    def mark(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.where("a != b").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # Edges run from the larger node a to the smaller node b.
    ordered = edges.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b"))
    links, before, number = stored(ordered, "links"), None, 0
    while (now := mark(links)) != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large, f"large{number}")
        smallest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(smallest)
        links, before, number = stored(small, f"small{number}"), now, number + 1
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _in_blocks(members: DataFrame) -> DataFrame:
    """Deals the members of each bucket into blocks where all pairs of different components meet.

    ``members`` has bucket, node, component and n_shingles.  One side of such a
    pair is always outside the bucket's largest component.  So the members
    outside are dealt into rows and all members into columns, and each row meets
    each column in one block; ``outer`` and ``inner`` tell on which side a member
    is there.  Buckets with one component are left out.
    """
    weight = F.sum(F.col("n_shingles") + 1000).alias("weight")
    components = members.groupBy("bucket", "component").agg(weight)
    buckets = components.groupBy("bucket").agg(
        F.sum("weight").alias("total"), F.max(F.struct("weight", F.col("component").alias("largest"))).alias("most")
    )
    buckets = buckets.where("total > most.weight").select(
        "bucket",
        "most.largest",
        F.expr(f"cast(ceil((total - most.weight) / {BLOCK_SHINGLES}) as long)").alias("rows"),
        F.expr(f"cast(ceil(total / {BLOCK_SHINGLES}) as long)").alias("columns"),
    )
    places = F.expr(
        """array_distinct(concat(
            transform(sequence(0L, rows - 1), r -> struct(r as row, own_column as column)),
            if(outside, transform(sequence(0L, columns - 1), c -> struct(own_row as row, c as column)), array())))"""
    )
    dealt = (
        members.join(buckets, "bucket")
        .withColumn("outside", F.expr("component != largest"))
        .withColumn("own_row", F.expr("pmod(xxhash64(node, 0), rows)"))
        .withColumn("own_column", F.expr("pmod(xxhash64(node, 1), columns)"))
        .withColumn("place", F.explode(places))
    )
    return dealt.select(
        *members.columns,
        "place.row",
        "place.column",
        F.expr("outside and place.row = own_row").alias("outer"),
        F.expr("place.column = own_column").alias("inner"),
    )


def _sides(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places of a block's outer and inner members, and the components of all."""
    outer, inner = (np.flatnonzero(block[side].to_numpy()) for side in ("outer", "inner"))
    return outer, inner, block["component"].to_numpy().copy()


def _remaining_links(sets: DataFrame, roots: DataFrame, docs: DataFrame, words: int, percent: int, folder: str) -> DataFrame:
    """node and centre: verified links between the components that ``roots`` leaves in the same bucket."""
    spark, similarity = docs.sparkSession, percent / 100

    def screen(block: pa.Table) -> pa.Table:
        """The members that may be similar to one of another component."""
        outer, inner, component = _sides(block)
        registers = np.frombuffer(b"".join(block["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
        bands = registers.view(f"<u{2 * REGISTERS // BANDS}")
        sizes, band = block["n_shingles"].to_numpy().astype(float), block["band"][0].as_py()
        likely, step = np.zeros(len(block), bool), max(1, (1 << 16) // len(inner)) if len(inner) else 1
        for start in range(0, len(outer), step):
            rows = outer[start : start + step, None]
            fits = np.minimum(sizes[rows], sizes[inner]) >= similarity * np.maximum(sizes[rows], sizes[inner]) - 1e-6
            row, column = np.nonzero(fits & (component[rows] != component[inner]))
            a, b = rows[row, 0], inner[column]
            unknown = ~(likely[a] & likely[b])
            a, b = a[unknown], b[unknown]
            # A pair that shares several buckets is looked at in the first one.
            first = (bands[a] == bands[b]).argmax(1) == band
            a, b = a[first], b[first]
            if len(a):
                near = may_reach(registers[a], registers[b], sizes[a], sizes[b], similarity)
                likely[a[near]] = likely[b[near]] = True
        return block.select(["bucket", "node", "component", "n_shingles"]).filter(pa.array(likely))

    def compare(block: pa.Table) -> pa.Table:
        """Links that join all components with similar members, one for each two that they join."""
        outer, inner, component = _sides(block)
        nodes, links = block["node"].to_numpy(), []
        found = shingle_sets(pc.cast(block["text"], pa.string()).combine_chunks(), words)
        sizes = np.array([len(s) for s in found])
        known, places = np.unique(np.concatenate(found), return_inverse=True)
        places, ends = places.astype(np.int32), np.cumsum(sizes)
        for a in outer.tolist():
            if (component[inner] == component[a]).all():
                continue
            own = np.zeros(len(known), bool)
            own[places[ends[a] - sizes[a] : ends[a]]] = True
            sums = np.concatenate([[0], np.cumsum(own[places], dtype=np.int32)])
            common = (sums[ends] - sums[ends - sizes])[inner]
            similar = (common > 0) & (100 * common >= percent * (sizes[a] + sizes[inner] - common))
            others = inner[similar & (component[inner] != component[a])]
            joined, first = np.unique(component[others], return_index=True)
            links += [(nodes[a], nodes[b]) for b in others[first]]
            component[np.isin(component, joined)] = component[a]
        node, centre = zip(*links) if links else ((), ())
        return pa.table({"node": pa.array(node, pa.int64()), "centre": pa.array(centre, pa.int64())})

    def placed(members: DataFrame) -> DataFrame:
        return members.join(roots, "node", "left").withColumn("component", F.coalesce("root", "node")).drop("root")

    members = placed(spark.read.parquet(f"{folder}/buckets").select("bucket", "band", "node", "n_shingles"))
    blocks = _in_blocks(members).join(sets.select("node", "registers"), "node")
    near = blocks.groupBy("bucket", "row", "column").applyInArrow(
        screen, "bucket long, node long, component long, n_shingles long"
    )
    near.distinct().write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    blocks = _in_blocks(near).join(_texts(near.select("node"), docs, f"{folder}/rest"), "node")
    return blocks.groupBy("bucket", "row", "column").applyInArrow(compare, "node long, centre long")


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are near copies, directly or through others.

    ``docs`` has doc_id (a number) and text.  Two documents are linked if their
    sets of ``words``-word shingles share at least ``percent`` % of their union.
    Returns one row per row of ``docs``: doc_id, n_shingles, component_id (the
    smallest doc_id that it is linked with, its own included) and kept (whether
    that is its own).  Texts that are null or have no words are linked with
    nothing, not even each other.  Rows that repeat are copies; rows with
    different texts under one id count as linked.  An empty table gives an
    empty result.
    """
    folder = new_work_folder(spark, "near-dedup")
    _sketches(docs.select("doc_id", "text"), words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    (
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("node"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n_shingles"))
        .write.parquet(f"{folder}/sets")
    )
    sets = spark.read.parquet(f"{folder}/sets")
    _likely(_bucket_pairs(sets, folder), sets, percent / 100).distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    roots = connected(spark, _verified(pairs, docs, words, percent, folder), folder)
    links = _remaining_links(sets, roots, docs, words, percent, folder)
    roots = connected(spark, roots.select("node", F.col("root").alias("centre")).union(links), f"{folder}/rest")
    classes = sets.select("set_key", "node").join(roots, "node", "left")
    classes = classes.select("set_key", F.coalesce("root", "node").alias("component"))
    component = F.coalesce("component", "doc_id")
    # Texts without words share a key that no class has.
    return sketches.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
