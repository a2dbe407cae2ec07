"""Exact deduplication of texts against immutable snapshots.

The corpus is taken in batches.  A batch's texts are reduced to digests and
grouped among themselves.  The groups are then screened against every earlier
snapshot by a static binary-fuse filter, two bytes or so per digest: most new
texts are ruled out without touching the snapshot's table.  Only positives are
joined with the snapshot's exact buckets, on every byte of the digest.  What
proves new becomes the next snapshot, which never changes afterwards.

Digests are spread evenly over shards, each with a filter of bounded size, so
filters are built and asked in parallel and nothing is broadcast.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.session import new_work_folder

BLANKS = b" \t\n\x0b\x0c\r"
MASK = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit finaliser that gives independent hashes for different seeds."""
    h = keys ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & int(MASK))
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h ^= h >> np.uint64(33)
        h *= np.uint64(factor)
    return h ^ (h >> np.uint64(33))


class FuseFilter:
    """A static set of 64-bit keys with no false negatives and about 1 in 65,536 false positives.

    Each key owns three slots, one in each of three neighbouring segments; the
    key is a member if their xor equals its 16-bit fingerprint.
    """

    def __init__(self, seed: int, segment: int, slots: np.ndarray):
        self.seed, self.segment, self.slots = seed, segment, slots

    @staticmethod
    def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
        start = _mix(keys, 3 * seed) % np.uint64(size // segment - 2)
        inner = _mix(keys, 3 * seed + 1)
        places = [
            (start + np.uint64(i)) * np.uint64(segment) + ((inner >> np.uint64(20 * i)) & np.uint64(segment - 1))
            for i in range(3)
        ]
        return np.stack(places).astype(np.int64), (_mix(keys, 3 * seed + 2) >> np.uint64(48)).astype(np.uint16)

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Peel keys that are alone in a slot, round by round, then fill the slots in reverse."""
        keys = np.unique(keys)
        segment = 1 << max(2, int(math.log(max(len(keys), 2)) / math.log(3.33) + 1.25))
        segments = max(3, math.ceil(len(keys) * 1.3 / segment) + 2)
        for seed in range(1000):
            segments += seed // 10  # a little more room after many failures
            size = segment * segments
            places, prints = cls._places(keys, seed, segment, size)
            count = np.bincount(places.ravel(), minlength=size)
            owners = np.zeros(size, np.int64)  # the xor of the keys in a slot is the key itself where one is left
            np.bitwise_xor.at(owners, places.ravel(), np.tile(np.arange(len(keys)), 3))
            peeled, ready = [], np.flatnonzero(count == 1)
            while len(ready):
                own, first = np.unique(owners[ready], return_index=True)
                peeled.append((own, ready[first]))
                gone = places[:, own].ravel()
                np.subtract.at(count, gone, 1)
                np.bitwise_xor.at(owners, gone, np.tile(own, 3))
                ready = np.unique(gone[count[gone] == 1])
            if sum(len(own) for own, _ in peeled) == len(keys):
                slots = np.zeros(size, np.uint16)
                for own, slot in reversed(peeled):
                    a, b, c = slots[places[:, own]]
                    slots[slot] ^= prints[own] ^ a ^ b ^ c
                return cls(seed, segment, slots)
        raise RuntimeError(f"no filter found for {len(keys)} keys")

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        places, prints = self._places(keys, self.seed, self.segment, len(self.slots))
        a, b, c = self.slots[places]
        return (a ^ b ^ c) == prints

    def to_bytes(self) -> bytes:
        return np.array([self.seed, self.segment], np.int64).tobytes() + self.slots.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> FuseFilter:
        seed, segment = np.frombuffer(data[:16], np.int64)
        return cls(int(seed), int(segment), np.frombuffer(data[16:], np.uint16))


def text_digests(docs: DataFrame) -> DataFrame:
    """doc_id, digest (SHA-256 of the text without blanks) and n_chars (code points of the whole text)."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                hashlib.sha256(text.as_buffer().to_pybytes().translate(None, BLANKS)).digest()
                for text in batch.column("text")
            ]
            lengths = pc.utf8_length(batch.column("text")).cast(pa.int64())
            columns = [batch.column("doc_id"), pa.array(found, pa.binary()), lengths]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "n_chars"])

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(digest, f"doc_id {kind}, digest binary, n_chars long")


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), np.uint64)[::4]


def _build_filter(table: pa.Table) -> pa.Table:
    built = FuseFilter.build(_keys(table["digest"])).to_bytes()
    return pa.table({"shard": table["shard"][:1], "filter": pa.array([built], pa.binary())})


def _screen(groups: pa.Table, filters: pa.Table) -> pa.Table:
    if not len(groups) or not len(filters):
        return groups.select(["digest"]).slice(0, 0)
    return groups.select(["digest"]).filter(
        pa.array(FuseFilter.from_bytes(filters["filter"][0].as_py()).may_contain(_keys(groups["digest"])))
    )


def _best(n_chars: str, doc_id: str):
    """Orders the copies of a text: most characters first, then smallest id."""
    return F.struct((-F.col(n_chars)).alias("minus_chars"), F.col(doc_id).alias("doc_id"))


def group_copies(
    spark: SparkSession, docs: DataFrame, batches: int = 3, keys_per_filter: int = 16384
) -> DataFrame:
    """Group documents whose texts are equal apart from blanks.

    ``docs`` has doc_id and text.  Returns one row per row of ``docs``: doc_id,
    keep_id (of the copy with the most characters, then the smallest id),
    group_size, kept, digest.  A null text counts as an empty one, and all
    empty texts are copies of each other.  Rows that repeat an id count as
    copies; if that id stays, all of its rows do.  An empty table gives an
    empty result.  ``keys_per_filter`` bounds the memory of one filter.
    """
    folder = new_work_folder(spark, "exact-dedup")
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int").alias("batch")
    text_digests(docs).select("*", batch).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    shards = max(1, math.ceil(digests.count() / batches / keys_per_filter))
    shard = F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int").alias("shard")

    snapshots: list[str] = []
    repeats: list[DataFrame] = []
    for number in range(batches):
        grouped = (
            digests.where(F.col("batch") == number)
            .groupBy("digest")
            .agg(F.count("*").alias("n"), F.min(_best("n_chars", "doc_id")).alias("best"))
            .select("*", shard)
        )
        grouped.write.parquet(f"{folder}/batch{number}")
        grouped = fresh = spark.read.parquet(f"{folder}/batch{number}")
        for path in snapshots:
            buckets, filters = spark.read.parquet(path), spark.read.parquet(f"{path}-filters")
            positive = (
                fresh.groupBy("shard").cogroup(filters.groupBy("shard")).applyInArrow(_screen, "digest binary")
            )
            positive.join(buckets.select("digest"), "digest", "left_semi").write.parquet(f"{path}-seen{number}")
            seen = spark.read.parquet(f"{path}-seen{number}")
            repeats.append(grouped.join(seen, "digest", "left_semi"))
            fresh = fresh.join(seen, "digest", "left_anti")
        path = f"{folder}/snapshot{number}"
        fresh.write.parquet(path)
        if number < batches - 1:
            buckets = spark.read.parquet(path).select("shard", "digest")
            buckets.groupBy("shard").applyInArrow(_build_filter, "shard int, filter binary").write.parquet(
                f"{path}-filters"
            )
        snapshots.append(path)

    groups = reduce(DataFrame.union, [spark.read.parquet(path) for path in snapshots]).drop("shard")
    if repeats:
        again = reduce(DataFrame.union, repeats).groupBy("digest").agg(F.sum("n").alias("more"), F.min("best").alias("other"))
        groups = groups.join(again, "digest", "left").select(
            "digest", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n"), F.least("best", "other").alias("best")
        )
    return digests.join(groups, "digest").select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
        "digest",
    )
