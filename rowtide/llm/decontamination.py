"""Benchmark decontamination by winnowed fingerprints.

A text's k-word hashes are winnowed: of every w neighbouring ones the least is kept. Any
shared run of k + w - 1 words therefore leaves a common fingerprint in both texts. Documents
are first matched on fingerprints; each hit is then extended to the full windows around it,
whose words must equal those of a benchmark window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.storage import same, stored
from rowtide.session import load_table

WINDOW = 10
# Places are kept modulo this number beside 40 bits of hash.
PLACES = 1 << 24
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text: runs of a-z, digits and non-ASCII characters, A-Z in lower case; null has none."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower()), _BETWEEN_WORDS)
    return F.filter(parts, lambda w: w != "")


def gram_size(span: int) -> int:
    """Words per hash for shared runs of ``span`` words; ``span - gram_size + 1`` hashes compete."""
    return span // 2 + 1


def fingerprints(words: Column, span: int) -> Column:
    """Winnowed k-grams of a word array, for shared runs of ``span`` words; null for shorter arrays.

    Each is one long: the k-gram's hash in the upper bits and its place, modulo ``PLACES``, below.
    """
    size = gram_size(span)
    window = span - size + 1

    def grams(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - size), lambda i: F.xxhash64(
            *[F.get(h, i + k) for k in range(size)]).bitwiseAND(F.lit(-PLACES)).bitwiseOR(i % PLACES))

    def winnowed(g: Column) -> Column:
        if window == 1:
            return g
        return F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(g) - window), lambda i: F.least(
            *[F.get(g, i + k) for k in range(window)])))

    def apply(value: Column, function) -> Column:
        # evaluates the array once instead of in each use
        return F.element_at(F.transform(F.array(value), function), 1)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) >= span, apply(apply(hashes, grams), winnowed))


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items: words, length, and the sorted ids of the items that have them.

    An item of fewer words than a window is one window as a whole; one without words has none.
    """
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w"))
    spans = words.where(F.size("w") > 0).withColumn("n", F.least(F.size("w"), F.lit(window)))
    at = spans.select("item_id", "w", "n", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("n") + 1)).alias("i"))
    return (at.groupBy(F.array_join(F.slice("w", F.col("i"), F.col("n")), " ").alias("words"), F.col("n"))
            .agg(F.array_sort(F.collect_set("item_id")).alias("items")))


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of each document (doc_id, text) that lie in a window of a benchmark item (item_id, text).

    Returns, for documents with a hit, ``doc_id``, ``text_hash`` (of the text), ``n_hit`` and
    ``items`` (sorted ids). Null texts have no words; repeated rows count once.
    """
    wanted = stored(benchmark_windows(items, window), "benchmark-windows")
    lengths = [r["n"] for r in wanted.select("n").distinct().orderBy("n").collect()]
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    hits = None
    for span in lengths:
        known = stored(wanted.where(F.col("n") == span).select(
            F.explode(fingerprints(F.split("words", " "), span)).alias("f")).select(
            F.col("f").bitwiseAND(F.lit(-PLACES)).alias("hash")).distinct(), "benchmark-fingerprints")
        marks = texts.select("doc_id", "text_hash", F.explode(fingerprints(words_of(F.col("text")), span)).alias("f"))
        found = marks.select("doc_id", "text_hash", F.col("f").bitwiseAND(F.lit(PLACES - 1)).cast("int").alias("place"),
                             F.col("f").bitwiseAND(F.lit(-PLACES)).alias("hash")).join(
            known, "hash", "left_semi").select("doc_id", "text_hash", "place", F.lit(span).alias("span"))
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return docs.limit(0).select("doc_id", F.lit(0).cast("long").alias("text_hash"), F.lit(0).alias("n_hit"),
                                    F.array().cast("array<string>").alias("items"))
    places = stored(hits.groupBy(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "span").agg(
        F.collect_set("place").alias("places")), "fingerprint-hits")
    near = texts.join(places, same(texts["doc_id"], places["hit_id"]) & (texts["text_hash"] == places["hit_hash"]))
    # each hit extends to the windows around its k-gram
    ahead = F.create_map(*[F.lit(x) for span in lengths for x in (span, span - gram_size(span))])[F.col("span")]
    places = F.flatten(F.transform("places", lambda p: F.sequence(p, F.greatest(p, F.size("w") - 1), F.lit(PLACES))))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda p: F.sequence(F.greatest(F.lit(0), p - ahead), p))))
    extended = near.select("doc_id", "text_hash", "span", words_of(F.col("text")).alias("w"), "places").withColumn("starts", starts)
    candidates = extended.select("doc_id", "text_hash", "span", F.explode(F.transform("starts", lambda s: F.struct(
        s.alias("start"), F.array_join(F.slice("w", s + 1, F.col("span")), " ").alias("words")))).alias("c"))
    matched = candidates.select("doc_id", "text_hash", "span", "c.start", "c.words").join(
        wanted.select("words", F.col("n").alias("span"), "items"), ["words", "span"])
    spans = F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("span")).alias("end"))))
    covered = F.aggregate(spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")), lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["reach"], s["start"]))).alias("n"),
        F.greatest(a["reach"], s["end"]).alias("reach")))["n"]
    return matched.groupBy("doc_id", "text_hash").agg(
        covered.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def judge_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``n_hit``, ``items`` and ``contaminated``; each row stays.

    Columns of ``docs`` with these names are replaced.
    """
    docs = docs.drop("n_hit", "items", "contaminated")
    found = stored(find_contamination(docs, items, window), "contamination").withColumnsRenamed(
        {"doc_id": "_id", "text_hash": "_hash"})
    return (docs.join(found, same(docs["doc_id"], found["_id"]) & (F.xxhash64(docs["text"]) == found["_hash"]), "left")
            .drop("_id", "_hash")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
                          "items": F.coalesce("items", F.array().cast("array<string>"))})
            .withColumn("contaminated", F.col("n_hit") > 0))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    docs = load_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = judge_contamination(docs, load_table(spark, data_dir, "benchmark"))
    return judged.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"), "n_hit",
                         F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
