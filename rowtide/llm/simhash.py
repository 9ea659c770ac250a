"""Near duplicates by SimHash, found through an index of positional bytes.

A fingerprint has 64 bits: bit i is set if it is set in over half of the hashes of the
text's word shingles. Fingerprints at most ``max_bits`` = 4 apart differ in at most four of
their eight bytes, so they share at least four bytes by position. The index posts every
distinct fingerprint under combinations of three positional bytes, chosen so that any four
shared positions contain one of them. Within a posting list, shared bytes are tallied, pairs
below the guaranteed four are dropped, and the bit distance of the rest is verified. Only a
spanning set of links leaves a list, never all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.components import connected_components
from rowtide.llm.storage import same, stored
from rowtide.session import load_table

SEED = 42
SHINGLE_WORDS = 4
MAX_BITS = 4
MIN_SHARED_BYTES = 8 - MAX_BITS
_LANES = np.uint64(0x0101010101010101)


def posting_positions() -> list[tuple[int, int, int]]:
    """Triples of byte positions such that any four of the eight positions contain one.

    With the positions in three groups, a triple is taken if it lies in one group or has two
    members in a group and one in the next.
    """
    group = [0, 0, 0, 1, 1, 1, 2, 2]

    def taken(triple: tuple[int, int, int]) -> bool:
        sizes = [sum(group[p] == g for p in triple) for g in range(3)]
        return 3 in sizes or any(sizes[g] == 2 and sizes[(g + 1) % 3] == 1 for g in range(3))

    return [t for t in combinations(range(8), 3) if taken(t)]


def majority_bits(hashes: np.ndarray) -> int:
    """64-bit value whose bits are set in over half of the hashes; 0 for none."""
    votes = np.zeros((8, 8), np.int64)
    for block in np.split(hashes, range(255, len(hashes), 255)):
        for bit in range(8):
            votes[:, bit] += ((block >> np.uint64(bit)) & _LANES).sum(dtype=np.uint64, keepdims=True).view(np.uint8)
    return sum(1 << (8 * byte + bit) for byte in range(8) for bit in range(8) if 2 * votes[byte, bit] > len(hashes))


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, A-Z in lower case; a shorter text is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:len(words) - size] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1:].tolist())),
                                     np.uint64, len(words) - size + 1))


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``bits`` (the fingerprint as a signed long) of every row of ``docs``; null text has no words."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text").cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in text), np.uint64, len(text))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                                             ["doc_id", "text_hash", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        prints, f"doc_id {kind}, text_hash long, bits long")


def spanning_links(bits: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members of a posting list that a chain of near pairs connects.

    Each step compares one reached fingerprint with those not reached yet, so a dense group is
    used up by its first few members.
    """
    left, right = [], []
    rest = bits
    while len(rest) > 1:
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            one = queue.pop()
            differ = rest ^ one
            shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            if near.any():
                reached, rest = rest[near], rest[~near]
                left.append(np.full(len(reached), one))
                right.append(reached)
                queue.extend(reached)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``src``, ``dst`` between distinct fingerprints (column ``bits``) at most four bits apart.

    All near fingerprints are connected through the links, though not each pair is listed.
    """
    keys = []
    for k, positions in enumerate(posting_positions()):
        mask = sum(0xFF << 8 * p for p in positions)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(k).alias("list"), F.col("bits").bitwiseAND(F.lit(signed)).alias("shared")))
    posted = prints.select("bits", F.explode(F.array(*keys)).alias("key"))
    lists = (posted.groupBy("key").agg(F.collect_list("bits").alias("members"))
             .where(F.size("members") > 1).select("members"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            values = members.flatten().to_numpy().view(np.uint64)
            bounds = np.concatenate([[0], np.cumsum(members.value_lengths().to_numpy())])
            pairs = [spanning_links(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*pairs)],
                                                 ["src", "dst"])

    return lists.mapInArrow(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Fingerprint and group of every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that a chain of fingerprints at most four bits apart
    reaches. Texts without words have fingerprint zero and are linked like any other; repeated
    rows share a group. Rows with a null doc_id are grouped but never name a group that has another id.
    ``leads`` marks the one text (``doc_id`` and ``text_hash``) of each group that stands for it.
    """
    rows = stored(with_fingerprints(docs, shingle_words), "simhash")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    prints = stored(rows.groupBy("bits").agg(F.min(place).alias("first")), "distinct-simhash")
    groups = connected_components(near_links(prints))
    named = (prints.join(groups, prints["bits"] == groups["node"], "left")
             .select("bits", "first", F.coalesce("component", "bits").alias("component")))
    smallest = named.groupBy("component").agg(F.min("first").alias("leader"))
    names = named.join(smallest, "component").select(F.col("bits").alias("_bits"), "leader")
    return (rows.join(names, same(rows["bits"], names["_bits"]))
            .select("doc_id", "text_hash", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                    F.col("leader.doc_id").alias("component_id"), same(place, F.col("leader")).alias("leads")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document by the SimHash of its 4-word shingles."""
    return near_duplicates(load_table(spark, data_dir, "documents")).drop("text_hash", "leads")
