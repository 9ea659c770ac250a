"""State in parts, and positions remembered over batches."""

import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.streaming.state import PART, SEEN, VersionedState, remember, unseen

ROWS = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_only_touched_parts_are_rewritten(spark, tmp_path):
    state = VersionedState(spark, str(tmp_path))

    def write(batch, table, parts):
        df = spark.createDataFrame(table, f"k string, n long, {PART} long")
        return rows(state.write_parts("t", batch, df, parts))

    assert write(0, [("a", 1, 0), ("b", 2, 1), ("c", 3, 2)], [0, 1, 2]) == [("a", 1), ("b", 2), ("c", 3)]
    assert write(1, [("b", 20, 1)], [1, 2]) == [("b", 20)]
    assert rows(state.read_parts("t", None, ROWS)) == [("a", 1), ("b", 20)]
    assert rows(state.read_parts("t", 1, ROWS, [1, 2])) == [("b", 2), ("c", 3)]
    assert write(1, [("c", 30, 2)], [1, 2]) == [("c", 30)]  # the batch again
    state.drop_outdated(2)
    assert sorted(p.name for p in tmp_path.glob("t/*/_part=*")) == ["_part=0", "_part=1", "_part=2"]
    assert rows(VersionedState(spark, str(tmp_path)).read_parts("t", None, ROWS)) == [("a", 1), ("c", 30)]


def test_positions_are_delivered_once(spark, tmp_path):
    rng = random.Random(2)
    state, seen = VersionedState(spark, str(tmp_path)), set()
    for batch in range(4):
        # made-up offsets with gaps, around the limits of blocks and parts, some delivered again
        given = {("t", p, rng.choice([0, 32_767, 32_768, 65_536, 1_048_575, 1_048_576, 10**12]) + rng.randrange(4)) for p in (0, 1) for _ in range(20)}
        records = spark.createDataFrame([(*g, b"v") for g in given], "topic string, partition int, offset long, value binary")
        for _ in range(2):  # a retry finds what the first try found
            fresh = unseen(state, batch, records)
            assert {tuple(r)[:3] for r in fresh.collect()} == given - seen
            remember(state, batch, records)
        seen |= given
    assert state.read_parts(SEEN, None, T.StructType([T.StructField("bits", T.BinaryType())])).agg(
        F.sum(F.bitmap_count("bits"))).first()[0] == len(seen)
