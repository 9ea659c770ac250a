"""Mixing of sources to target weights in blocks of equal length.

Each source's documents are laid end to end in a pseudorandom order and cut into blocks of
``block_words`` words. A source gets as many slots as its target needs; the slots are thrown
over the output shards, which draws each source's counts per shard from a multinomial with a
fixed total. A slot's number goes through a pseudorandom permutation of the source's block
numbers, a new one for each pass over the source, and the blocks are joined by number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.storage import same, stored
from rowtide.session import load_table

BLOCK_WORDS = 128
SHARD_BLOCKS = 8192
MAX_PASSES = 2
_STREAM_PART = 5_000
_SLOT_PART = 10_000
_ROUNDS = 24
_WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size, weight).

    All targets sum to ``share`` of all sizes and follow the weights, but none exceeds ``passes``
    times its source's size; what is cut off there goes to the others by weight.
    """
    cap = F.col("source_size") * passes
    by_fill = Window.orderBy(cap / F.col("weight"), "source")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything) * share
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = sizes.withColumns({"level": level, "rank": F.row_number().over(by_fill)})
    full = F.col("level") * F.col("weight") >= cap
    last = F.min_by("level", F.when(~full, F.col("rank"))).over(everything)
    return ranked.withColumn("target", F.when(full, cap).otherwise(last * F.col("weight")).cast("double")).drop("level", "rank")


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """Pseudorandom permutation of ``0 .. size - 1``, chosen by ``key``.

    In each round a number and its mirror image around a random point change places or not, as a
    hash of the two decides, so every round is a permutation for any size.
    """
    def swap(x: Column, r: Column) -> Column:
        mirror = F.pmod(F.pmod(F.xxhash64(r, *key), size) - x, size)
        return F.when(F.xxhash64(r, F.greatest(x, mirror), *key) % 2 == 0, x).otherwise(mirror)
    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index, swap)


def draw_mixture(sized: DataFrame, weights: DataFrame, share: float, block_words: int = BLOCK_WORDS,
                 seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Mix ``sized`` (row, doc_id, source, size) by ``weights`` (source, weight).

    Returns the sources (source, source_size, weight, target, ...) and the mixture: for every
    output ``shard`` and ``slot``, the pieces of rows in it (``row``, first word ``start``,
    ``n_words``). A source in all takes about its target; no row is taken over twice. ``row``
    identifies a row; a null source is a source like others, one without a weight takes no part,
    and empty documents are in no block. The result depends on the data and ``seed`` alone.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    sources = source_targets(sizes.join(given, same(sizes["source"], given["_source"])).drop("_source"), share)
    sources = stored(sources.withColumn("n_blocks", F.ceil(F.col("source_size") / block_words)).withColumn(
        "n_slots", F.when(F.col("source_size") > 0, F.least(
            F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")).cast("long"),
            MAX_PASSES * F.col("n_blocks"))).otherwise(0)), "mixture-sources").withColumn("key", F.xxhash64("source", F.lit(seed)))

    # place of every document in its source's stream: running sums within parts, then over the parts
    facts = sources.select(F.col("source").alias("_source"), "key", "n_docs")
    order = F.xxhash64("doc_id", F.lit(seed))
    dealt = (sized.where("size > 0").join(facts, same(sized["source"], facts["_source"]))
             .withColumn("order", order)
             .withColumn("part", F.pmod("order", F.ceil(F.col("n_docs") / _STREAM_PART))))
    in_part = Window.partitionBy("key", "part").orderBy("order", "doc_id", "size", "row")
    placed = dealt.select("row", "key", "part", "size", (F.sum("size").over(in_part) - F.col("size")).alias("at"))
    parts = dealt.groupBy("key", "part").agg(F.sum("size").alias("part_size"))
    parts = parts.select("key", "part", (F.sum("part_size").over(Window.partitionBy("key").orderBy("part"))
                                         - F.col("part_size")).alias("offset"))
    placed = placed.join(parts, ["key", "part"]).select("row", "key", "size", (F.col("at") + F.col("offset")).alias("at"))
    first = F.col("block") * block_words
    start, end = F.greatest(F.col("at"), first), F.least(F.col("at") + F.col("size"), first + block_words)
    pieces = placed.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("at") / block_words), F.floor((F.col("at") + F.col("size") - 1) / block_words)))).select(
        "key", "block", "row", (start - F.col("at")).alias("start"), (end - start).alias("n_words"), start.alias("order"))

    shards = sources.agg(F.greatest(F.lit(1), F.ceil(F.sum("n_slots") / SHARD_BLOCKS))).first()[0] or 1
    parts = sources.where("n_slots > 0").select("key", "n_slots", "n_blocks", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(_SLOT_PART).cast("long"))).alias("from"))
    tasks = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slots = parts.repartition(tasks, "key", "from").select("key", "n_blocks", F.explode(
        F.sequence(F.col("from"), F.least(F.col("from") + _SLOT_PART, F.col("n_slots")) - 1)).alias("draw"))
    turn = F.floor(F.col("draw") / F.col("n_blocks"))
    drawn = slots.select("key", F.pmod(F.xxhash64("key", "draw"), F.lit(shards)).alias("shard"),
                         F.xxhash64("draw", "key").alias("slot"),
                         permuted(F.col("draw") % F.col("n_blocks"), F.col("n_blocks"), F.col("key"), turn).alias("block"))
    # slots come from few rows but are many, which a size estimate would miss
    return sources, drawn.hint("merge").join(pieces.hint("merge"), ["key", "block"]).select("shard", "slot", "order", "row", "start", "n_words")


def mixed_texts(docs: DataFrame, weights: DataFrame, share: float, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Mix the texts of ``docs`` (doc_id, source, text): one row per document piece of each block.

    Rows of a ``shard`` in the order of ``slot`` and ``piece`` make up its text. ``text`` is the
    piece's words with the white space that follows them.
    """
    rows = stored(docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "mixture-texts")
    _, mixture = draw_mixture(rows.drop("text"), weights, share, block_words)
    taken = mixture.groupBy("row").agg(F.collect_list(F.struct("shard", "slot", "order", "start", "n_words")).alias("pieces"))
    words = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = rows.join(taken, "row").select("doc_id", "source", "pieces", words.alias("words")).select(
        "doc_id", "source", F.explode(F.transform("pieces", lambda p: F.struct(
            p["shard"].alias("shard"), p["slot"].alias("slot"), p["order"].alias("piece"), p["n_words"].alias("n_words"),
            F.array_join(F.slice("words", (p["start"] + 1).cast("int"), p["n_words"].cast("int")), "").alias("text")))).alias("p"))
    return cut.select("p.shard", "p.slot", "p.piece", "doc_id", "source", "p.n_words", "p.text")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for the sources of ``docs`` by code point, null last, repeating ``cycle``."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.get(F.array(*map(F.lit, cycle)), (rank % len(cycle))).alias("weight"))


def document_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from every document."""
    docs = load_table(spark, data_dir, "documents")
    sized = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .withColumn("row", F.monotonically_increasing_id()), "document-sizes")
    sources, mixture = draw_mixture(sized, cycled_weights(sized), 1.5)
    taken = mixture.groupBy("row").agg(F.sum("n_words").alias("taken"))
    facts = sources.select(F.col("source").alias("_source"), "source_size", "target")
    return (sized.join(facts, same(sized["source"], facts["_source"])).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))
