import math
import random

from pyspark.sql import functions as F

from rowtide.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute(rows, positives=5, n=10):
    """Hard negatives of the rows whose id is divisible by 5, by comparing all rows."""
    best = {}
    for vec_id, vector, label, _ in rows:
        if None in (vec_id, vector, label) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        best[vec_id] = min(best.get(vec_id, row), row)
    out = []
    for a, (label, x) in best.items():
        if a % 5:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in best.items() if len(y) == len(x) and i != a)
        for minus, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and 30 * -minus <= 100 * -s[0] <= 90 * -minus][:n]
            out += [(a, p, r + 1, i, -minus, -score) for r, (score, i, _) in enumerate(fits)]
    return sorted(out)


def vectors(n, width, seed, values):
    rng = random.Random(seed)
    return [(i, [float(rng.choice(values)) for _ in range(width)], rng.randrange(3), "x") for i in range(n)]


def found(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in negatives.hard_negatives(df, F.col("vec_id") % 5 == 0).collect())


def test_against_brute_force(spark, monkeypatch):
    # made-up vectors: many ties, repeated ids, odd components, other widths, no components, copies
    ties = [i / 64 for i in range(-4, 8)]
    rows = vectors(300, 4, 1, ties) + [(i + 1000, v, lab, s) for i, v, lab, s in vectors(120, 3, 2, ties)]
    rows += [(7, [1.0, 1.0, 0.5, 0.5], 0, None), (7, [1.0, 1.0, 0.25, 0.5], 0, None), (None, [1.0] * 4, 1, ""), (2000, None, 1, ""),
             (2005, [1.0, None, 1.0, 1.0], 1, ""), (2010, [float("nan")] * 4, 1, ""), (2015, [float("inf"), 0.0, 0.0, 0.0], 1, ""),
             (2020, [1.0] * 4, None, ""), (2025, [0.0] * 4, 1, ""), (2030, [], 1, ""), (2031, [], 1, ""), (2032, [], 2, "")]
    rows += [(3000 + i, [0.1, 0.1, 0.1, 0.0], 2, "") for i in range(40)]
    expected = brute(rows)
    assert expected and found(spark, rows) == expected
    monkeypatch.setattr(negatives, "BLOCK_ROWS", 50)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 20)
    assert found(spark, rows) == expected


def test_search_stops_early_and_is_exact(spark):
    rng = random.Random(3)
    rows = [(i, [rng.gauss(0, 1), rng.gauss(0, 1)], rng.randrange(3), "") for i in range(3000)]
    assert found(spark, rows[:2000:4] + rows[2000:2100]) == brute(rows[:2000:4] + rows[2000:2100])
    block = negatives.Block(negatives.usable_rows(spark.createDataFrame(rows, SCHEMA)).toArrow())
    read = []

    class Counted(type(block.vectors)):
        def __getitem__(self, at):
            read.append(len(at) if getattr(at, "ndim", 0) == 1 else 0)
            return super().__getitem__(at)

    block.vectors = block.vectors.view(Counted)
    block.best(block.vectors[0].view(type(block.ids)), block.labels >= 0, [(-2**62, 2**62)], 5)
    assert 0 < sum(read) < len(rows)


def test_no_rows(spark):
    assert found(spark, []) == []
    assert found(spark, [(5, [1.0], 1, "")]) == []
