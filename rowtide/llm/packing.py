"""Training sequences without padding, none of which crosses two documents.

A document of ``n`` tokens is cut into pieces whose lengths are the powers of two that add up
to ``n`` (none above the longest sequence). Each piece is a sequence of its own. Pieces of one
length form a bucket, so a trainer draws batches of equal length and pads nothing.

Any document gives at least one piece: a null or empty text is just the end token. Only ``doc_id``
and ``text`` are read, so other columns cannot clash. Repeated rows are documents of their own. An
empty table gives no sequence.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.session import load_table

LONGEST = 2048
END_ID = 1
VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary splits a text into words before it merges bytes, and its one control string.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTROL = "<|endoftext|>"
# Tokens gathered before a batch of pieces leaves the Python worker.
BATCH_TOKENS = 1 << 20


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The byte-pair encoding of a ranks file's content."""
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=merges,
                             special_tokens={CONTROL: len(merges)})


def piece_lengths(n: int, longest: int = LONGEST) -> np.ndarray:
    """Powers of two up to ``longest`` that add up to ``n``, largest first."""
    powers = longest >> np.arange(longest.bit_length())
    return np.concatenate([np.full(n // longest, longest), powers[(powers & (n % longest)) > 0]])


def _pieces(schema: pa.Schema, doc_ids: list, tokens: list[np.ndarray], longest: int) -> pa.RecordBatch:
    lengths = [piece_lengths(len(t), longest) for t in tokens]
    of = np.repeat(np.arange(len(tokens)), [len(x) for x in lengths])
    length = np.concatenate(lengths).astype(np.int64)
    sizes = np.array([len(t) for t in tokens], np.int64)
    end = np.cumsum(length)
    start = end - length - (np.cumsum(sizes) - sizes)[of]
    ids = pa.Array.from_buffers(pa.binary(), len(length), [
        None, pa.py_buffer((np.concatenate([[0], end]) * 4).astype(np.int32)), pa.py_buffer(np.concatenate(tokens))])
    doc_id = pa.array(doc_ids, schema.field("doc_id").type).take(pa.array(of))
    return pa.record_batch([doc_id, pa.array(start), pa.array(length), ids, pa.array(sizes[of])], schema=schema)


def pack(docs: DataFrame, ranks: bytes, end_id: int = END_ID, longest: int = LONGEST) -> DataFrame:
    """Sequences of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id``.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit numbers, ``start`` counts the
    document's tokens before it and ``doc_tokens`` all of them, with the ``end_id`` that closes each
    document. ``ranks`` is the content of a vocabulary's ranks file. ``longest`` is a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    chosen = docs.select("doc_id", "text")
    layout = pa.schema([("doc_id", _arrow_type(chosen)), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(ranks)
        doc_ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                found = codec.encode_to_numpy(text.as_py() or "", allowed_special={CONTROL})
                doc_ids.append(doc_id.as_py())
                tokens.append(np.append(found, end_id).astype("<u4"))
                held += len(tokens[-1])
                if held >= BATCH_TOKENS:
                    yield _pieces(layout, doc_ids, tokens, longest)
                    doc_ids, tokens, held = [], [], 0
        if doc_ids:
            yield _pieces(layout, doc_ids, tokens, longest)

    schema = f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long"
    return chosen.mapInArrow(cut, schema).withColumn("sequence_id", F.monotonically_increasing_id())


def _arrow_type(docs: DataFrame) -> pa.DataType:
    return docs.select("doc_id").limit(0).toArrow().schema.field("doc_id").type


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet with one folder per length, so that a reader of one bucket reads nothing else."""
    sequences.write.mode("overwrite").partitionBy("length").parquet(path)


def document_sequences(spark: SparkSession, data_dir: str, vocabulary_dir: str | None = None) -> DataFrame:
    """Where each token of ``documents`` went: one row per piece, with a checksum of its ids."""
    with open(os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        ranks = file.read()
    return pack(load_table(spark, data_dir, "documents"), ranks).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"))
