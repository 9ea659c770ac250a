"""Hard negatives for contrastive training, by sorted access to single components.

For each anchor the best rows of its own label are its positives. Rows of other labels whose score
lies in a window below a positive's score are hard negatives: close to the anchor, but not so close
that they may be positives with a wrong label.

Rows are dealt into blocks of bounded size, and each block meets each block of anchors once. Within a
block every component has a list of the rows sorted by its value. A search reads these lists side by
side, from the end that the sign of the anchor's component favours, and scores each row it meets.
The values where the lists stand bound the score of any row not met yet: once this threshold is
strictly below the last score that every window needs, no such row can matter, ties included.

Scores are exact integers: each component counts as the floor of 256 times its value. Rows with a null
id or label, a null vector, or a component that is null or not finite take no part, nor do vectors
longer than about 740,000, whose scores would not fit a long. Rows score only rows of as many
components. A repeated id counts once, with its least label and vector. Other columns are not read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.storage import stored

SCALE = 256
# Greatest squared length of a scaled vector; ninety times any score then fits a long.
MAX_SQUARE = float(1 << 55)
BLOCK_ROWS = 1 << 14
BLOCK_ANCHORS = 1 << 11
FIRST_DEPTH = 64


def usable_rows(items: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` (scaled to integers) of the rows that take part."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    square = F.aggregate(scaled, F.lit(0.0), lambda total, x: total + x * x)
    # NaN counts as greater than any number here, and a null component makes the sum null
    return (items.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (square < MAX_SQUARE))
            .select("vec_id", F.struct("label", F.transform(scaled, lambda x: F.floor(x)).alias("vector")).alias("row"))
            .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.label", "row.vector"))


class Block:
    """Rows with a sorted list for each component."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["vec_id"].to_numpy()
        self.labels = rows["label"].to_numpy()
        self.vectors = vectors(rows)
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each (low, high) window: row numbers and scores of its first ``k`` allowed rows."""
        n = len(self.ids)
        used = np.flatnonzero(anchor)
        high, low = used[anchor[used] > 0], used[anchor[used] < 0]
        seen, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        depth, until = 0, min(n, FIRST_DEPTH) if len(used) else n
        while True:
            met = np.zeros(n, bool)
            if until == n:
                met[:] = True
            else:
                met[self.rising[n - until:n - depth, high]] = True
                met[self.rising[depth:until, low]] = True
            new = np.flatnonzero(met & ~seen)
            scores[new] = self.vectors[new] @ anchor
            seen[new] = True
            depth, until = until, min(n, 2 * until)
            found = [np.flatnonzero(seen & allowed & (scores >= lo) & (scores <= hi)) for lo, hi in windows]
            if depth == n:
                break
            threshold = (anchor[high] @ self.vectors[self.rising[n - depth, high], high]
                         + anchor[low] @ self.vectors[self.rising[depth - 1, low], low])
            if all(threshold < (np.partition(scores[rows], len(rows) - k)[len(rows) - k] if len(rows) >= k else lo)
                   for rows, (lo, _) in zip(found, windows)):
                break
        return [self._first(rows, scores, k) for rows in found]

    def _first(self, rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        if len(rows) > k:
            rows = rows[scores[rows] >= np.partition(scores[rows], len(rows) - k)[len(rows) - k]]
        rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:k]]
        return rows, scores[rows]


def vectors(rows: pa.Table) -> np.ndarray:
    column = rows["vector"].combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def meet(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int, search, schema: str) -> DataFrame:
    """Apply ``search(row block, anchor block)`` to every pair of blocks."""
    of_rows, of_anchors = (math.ceil(n / size) or 1 for n, size in ((n_rows, BLOCK_ROWS), (n_anchors, BLOCK_ANCHORS)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.select("*", F.size("vector").alias("width"), F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    keys = ["width", "row_block", "anchor_block"]
    return (dealt(rows, "row_block", of_rows, "anchor_block", of_anchors).groupBy(*keys)
            .cogroup(dealt(anchors, "anchor_block", of_anchors, "row_block", of_rows).groupBy(*keys))
            .applyInArrow(search, schema))


def _found(layout: dict[str, pa.DataType], parts: list[list[np.ndarray]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[] for _ in layout]
    return pa.table([pa.array(c, t) for c, t in zip(columns, layout.values())], names=list(layout))


def _first_ranked(found: DataFrame, group: list[str], score: str, id_column: str, k: int) -> DataFrame:
    """The first ``k`` rows of each group over all blocks, with their ``rank``."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), id_column)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(items: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives of each anchor and each of its first ``positives``.

    ``items`` has ``vec_id, embedding, label``; ``is_anchor`` tells by ``vec_id`` and ``label`` which rows are
    anchors. A negative's score lies between the two percentages of the positive's score. Higher
    scores come first, ties by smaller id.
    """
    rows = stored(usable_rows(items.select("vec_id", "embedding", "label")), "vectors")
    anchors = rows.where(is_anchor)
    sizes = rows.count(), anchors.count()

    def best_positives(block_rows: pa.Table, block_anchors: pa.Table) -> pa.Table:
        layout = {"anchor_id": pa.int64(), "positive_id": pa.int64(), "positive_score": pa.int64()}
        parts = []
        if block_rows.num_rows and block_anchors.num_rows:
            block = Block(block_rows)
            whole = np.array([[np.iinfo(np.int64).min, np.iinfo(np.int64).max]])
            for a, label, x in zip(block_anchors["vec_id"].to_pylist(), block_anchors["label"].to_pylist(), vectors(block_anchors)):
                [(at, scores)] = block.best(x, (block.labels == label) & (block.ids != a), whole, positives)
                parts.append([np.full(len(at), a), block.ids[at], scores])
        return _found(layout, parts)

    def best_negatives(block_rows: pa.Table, block_anchors: pa.Table) -> pa.Table:
        layout = {c: pa.int64() for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        parts = []
        if block_rows.num_rows and block_anchors.num_rows:
            block = Block(block_rows)
            for a, label, found, x in zip(*[block_anchors[c].to_pylist() for c in ("vec_id", "label", "positives")], vectors(block_anchors)):
                scores = np.array([p["positive_score"] for p in found], np.int64)
                windows = np.stack([-(-low_percent * scores // 100), high_percent * scores // 100], 1)
                for p, (at, negative) in zip(found, block.best(x, block.labels != label, windows, negatives)):
                    parts.append([np.full(len(at), a), np.full(len(at), p["positive_id"]), np.full(len(at), p["positive_score"]),
                                  block.ids[at], negative])
        return _found(layout, parts)

    near = meet(rows, anchors, *sizes, best_positives, "anchor_id long, positive_id long, positive_score long")
    near = _first_ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    matched = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    hard = meet(rows, stored(anchors.join(matched, "vec_id"), "anchors"), *sizes, best_negatives,
                "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first_ranked(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
