"""Versioned Parquet state for micro-batch views, and the positions that a job has read.

Each batch writes its new state under ``<root>/<name>/v=<batch_id>`` and
reads the newest complete version of an earlier batch. A retried batch
overwrites its own version, so replays after a failure neither lose nor
double-count changes; writing the state also cuts the plan lineage at
every batch. Paths go through Hadoop's FileSystem, so the store works on
any shared file system the cluster names.

A large table is kept in parts. A batch reads and writes only the parts that it touches; the other
parts stay where an earlier batch wrote them.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.sources.topics import marked, offset_bits, offset_block

PART = "_part"
# Parts of a table that is dealt out by the hash of a key.
HASH_PARTS = 16


def part_of(*columns: str | Column) -> Column:
    """Number of the part that holds a key."""
    return F.pmod(F.xxhash64(*columns), F.lit(HASH_PARTS))


def touched_parts(*tables: DataFrame) -> list[int]:
    """Numbers of the parts that rows of ``tables`` (each with a ``PART`` column) belong to."""
    return sorted({r[0] for t in tables for r in t.select(PART).distinct().collect()})


class VersionedState:
    """State tables of one view, one Parquet folder per table and batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: dict[str, set[int]] = {}
        self._parts: dict[tuple[str, int], list[int]] = {}

    def _fs(self, path: str):
        jvm = self.spark._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def versions(self, name: str) -> list[int]:
        """Batch ids with a complete version of table ``name``."""
        base, fs = self._fs(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        jvm = self.spark._jvm
        out = []
        for status in fs.listStatus(base):
            leaf = status.getPath().getName()
            if leaf.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(leaf[2:]))
        return sorted(out)

    def read_before(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """The newest version written by a batch before ``batch_id`` (empty if none)."""
        earlier = [v for v in self.versions(name) if v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/v={earlier[-1]}")

    def read_all_before(self, name: str, batch_id: int | None, schema: T.StructType) -> DataFrame:
        """Rows of every version written before ``batch_id`` (of all versions if None), for tables
        whose versions each hold one batch's own rows."""
        earlier = [f"{self.root}/{name}/v={v}" for v in self.versions(name) if batch_id is None or v < batch_id]
        if not earlier:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*earlier)

    def read_latest(self, name: str, schema: T.StructType) -> DataFrame:
        vs = self.versions(name)
        if not vs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}/v={vs[-1]}")

    def write(self, name: str, batch_id: int, df: DataFrame, keep: bool = False) -> DataFrame:
        """Store ``df`` as batch ``batch_id``'s version and return it read back; with ``keep`` it never counts as outdated."""
        path = f"{self.root}/{name}/v={batch_id}"
        df.write.mode("overwrite").parquet(path)
        if not keep:
            self._written.setdefault(name, set()).add(batch_id)
        return self.spark.read.schema(df.schema).parquet(path)

    def _newest_parts(self, name: str, batch_id: int | None) -> dict[int, int]:
        """The newest version of each part, of those that batches before ``batch_id`` wrote (all if None)."""
        newest = {}
        for v in self.versions(name):
            if batch_id is not None and v >= batch_id:
                break
            if (name, v) not in self._parts:
                base, fs = self._fs(f"{self.root}/{name}/v={v}")
                names = [status.getPath().getName() for status in fs.listStatus(base)]
                self._parts[name, v] = [int(n.removeprefix(f"{PART}=")) for n in names if n.startswith(f"{PART}=")]
            newest |= dict.fromkeys(self._parts[name, v], v)
        return newest

    def parts(self, name: str, batch_id: int | None) -> set[int]:
        """Numbers of the parts that batches before ``batch_id`` wrote (all batches if None)."""
        return set(self._newest_parts(name, batch_id))

    def read_parts(self, name: str, batch_id: int | None, schema: T.StructType, parts: Collection[int] | None = None) -> DataFrame:
        """Rows of the named parts (all if None) as they were before ``batch_id`` (as they are now if None)."""
        paths = [f"{self.root}/{name}/v={v}/{PART}={part}" for part, v in self._newest_parts(name, batch_id).items()
                 if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def write_parts(self, name: str, batch_id: int, df: DataFrame, parts: Collection[int]) -> DataFrame:
        """Replace ``parts`` by the rows of ``df``, which has a ``PART`` column; returns the rows read back."""
        path = f"{self.root}/{name}/v={batch_id}"
        self._parts.pop((name, batch_id), None)
        df.hint("rebalance", PART).write.mode("overwrite").partitionBy(PART).parquet(path)
        for part in parts:
            # a part left without rows is empty from now on
            folder, fs = self._fs(f"{path}/{PART}={part}")
            fs.mkdirs(folder)
        self._written.setdefault(name, set()).add(batch_id)
        schema = T.StructType([f for f in df.schema.fields if f.name != PART])
        return self.read_parts(name, batch_id + 1, schema, parts)

    def drop_outdated(self, batch_id: int) -> None:
        """Delete versions that neither ``batch_id`` nor a retry of it reads.

        Of the versions before ``batch_id`` the newest stays, of a table in parts the newest of each
        part. Only versions that this object wrote are deleted, not those of earlier runs.
        """
        for name, written in self._written.items():
            newest = self._newest_parts(name, batch_id)
            if newest:
                for old in [v for v in written if v < batch_id]:
                    for part in [p for p in self._parts[name, old] if newest[p] > old]:
                        path, fs = self._fs(f"{self.root}/{name}/v={old}/{PART}={part}")
                        fs.delete(path, True)
                        self._parts[name, old].remove(part)
                continue
            for old in sorted(v for v in written if v < batch_id)[:-1]:
                path, fs = self._fs(f"{self.root}/{name}/v={old}")
                fs.delete(path, True)
                written.discard(old)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


# Positions read so far, one bit each; a bitmap covers a block of 32,768 offsets.
SEEN = "seen"
SEEN_BLOCKS = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                            T.StructField("block", T.LongType()), T.StructField("bits", T.BinaryType())])
# Blocks of one part; a stream that moves on leaves the parts of earlier offsets alone.
BLOCKS_IN_PART = 32


def _part(block: Column) -> Column:
    return F.floor(block / BLOCKS_IN_PART)


def unseen(state: VersionedState, batch_id: int, records: DataFrame) -> DataFrame:
    """Records whose position no batch before ``batch_id`` remembered."""
    if not state.parts(SEEN, batch_id):
        return records
    parts = touched_parts(records.select(_part(offset_block(F.col("offset"))).alias(PART)))
    seen = state.read_parts(SEEN, batch_id, SEEN_BLOCKS, parts)
    return marked(records, seen, "_seen").where(~F.col("_seen")).drop("_seen")


def remember(state: VersionedState, batch_id: int, positions: DataFrame) -> None:
    """Add positions (topic, partition, offset) to those that later batches leave out."""
    key = ["topic", "partition", "block"]
    new = positions.groupBy("topic", "partition", offset_block(F.col("offset")).alias("block")).agg(offset_bits(F.col("offset")).alias("bits"))
    # a batch is read whole each time that it is used, its bitmaps are small
    new = state.write("read", batch_id, new.withColumn(PART, _part(F.col("block"))))
    parts = touched_parts(new)
    old = state.read_parts(SEEN, batch_id, SEEN_BLOCKS, parts).withColumn(PART, _part(F.col("block")))
    state.write_parts(SEEN, batch_id, old.unionByName(new).groupBy(PART, *key).agg(F.bitmap_or_agg("bits").alias("bits")), parts)
