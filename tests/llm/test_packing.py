import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rowtide.llm import packing

# Made-up texts: odd white space, a control string, other scripts, long runs without a break.
TEXTS = [None, "", " ", "one two  three\n\n\tfour 'll 12345", "a<|endoftext|>b", "añ日本語 🙂  x", "ab" * 3000,
         "word " * 5000, "x" * 40_000, " " * 5000 + "end"]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), "rb") as file:
        return file.read()


def test_piece_lengths():
    for n in [*range(1, 300), 2047, 2048, 2049, 70_001]:
        parts = packing.piece_lengths(n, 64)
        assert parts.sum() == n and parts.max() <= 64
        assert all(p & (p - 1) == 0 for p in parts.tolist())
        assert (parts < 64).sum() == len(set(parts[parts < 64].tolist()))


def test_pieces_hold_every_token_once(spark, ranks):
    codec = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in enumerate(TEXTS)] + [(None, "no id", "y", 8)],
                                 "doc_id long, text string, ids string, length int")
    rows = packing.pack(docs, ranks).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
        assert ids == [*codec.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        at = 0
        for r in own:
            assert (r["start"], r["length"] * 4, r["doc_tokens"]) == (at, len(r["ids"]), len(ids))
            assert r["length"] <= packing.LONGEST and r["length"] & (r["length"] - 1) == 0
            at += r["length"]


def test_document_sequences(spark, odd, ranks):
    rows = packing.document_sequences(spark, odd).collect()
    whole = packing.pack(spark.read.parquet(f"{odd}/documents.parquet"), ranks).collect()
    assert (sorted((r["doc_id"], r["start"], r["ids_crc32"]) for r in rows)
            == sorted((r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in whole))


def test_no_documents(spark, ranks, tmp_path):
    none = packing.pack(spark.createDataFrame([], "doc_id long, text string"), ranks)
    assert none.collect() == []
    some = packing.pack(spark.createDataFrame([(1, "a b c"), (2, "d")], "doc_id long, text string"), ranks, longest=2)
    packing.write_buckets(some, str(tmp_path / "packed"))
    back = spark.read.parquet(str(tmp_path / "packed"))
    assert {(r["length"], len(r["ids"])) for r in back.collect()} == {(2, 8)}
    with pytest.raises(ValueError):
        packing.pack(back, ranks, longest=100)
