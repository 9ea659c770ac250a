"""Operators on whole texts against plain-Python versions, on stored tables and on odd rows made up for the test."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.llm import decontamination, line_quality, simhash, substrings
from tests.llm import brute

SENTENCE = "one two three four five six seven eight nine ten eleven twelve "
ODD = [None, "", "   \n\t ", "word", "Ünï cödé", SENTENCE * 3, SENTENCE * 3, SENTENCE + "x " + SENTENCE.upper(),
       "a\n\nb\na\n a", "\x0b#|<> \x1f end", "same " * 60, "tail\n", "\n\nhead " + SENTENCE * 2 + "\n" + SENTENCE,
       "".join(f"w{i} " for i in range(30_000)) + SENTENCE * 2]


@pytest.fixture(scope="module")
def texts(data_root):
    rows = pq.read_table(data_root / "sf0.001" / "documents.parquet").select(["doc_id", "text"]).to_pylist()
    found = [(r["doc_id"], r["text"]) for r in rows]
    top = max(i for i, _ in found)
    return found + [(top + 1 + k, t) for k, t in enumerate(ODD)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string").repartition(3)


def test_benchmark_windows_are_found(spark, data_root, texts, docs):
    items = [(r["item_id"], r["text"]) for r in pq.read_table(data_root / "sf0.001" / "benchmark.parquet").to_pylist()]
    items += [(1000, "Four, five; SIX"), (1001, None), (1002, " ?! "), (1003, SENTENCE), (1004, SENTENCE), (1005, "ünï")]
    got = {r["doc_id"]: (r["n"], r["n_hit"], r["items"]) for r in decontamination.judge_contamination(
        docs, spark.createDataFrame(items, "item_id long, text string")).withColumn(
        "n", F.size(decontamination.words_of(F.col("text")))).collect()}
    assert [got[i] for i, _ in texts] == brute.benchmark_hits(texts, items)


def test_no_benchmark_and_no_documents(spark, docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.judge_contamination(docs, items).where("contaminated").count() == 0
    assert decontamination.judge_contamination(docs.limit(0), items).count() == 0


def test_text_measures(texts, docs):
    hosted = docs.withColumn("host", F.lit("h")).withColumn("lines", F.lit(1))
    got = {r["doc_id"]: r for r in line_quality.judge_lines(hosted).collect()}
    for i, text in texts:
        r = got[i]
        n, _, _, _, repeated = want = brute.text_measures(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n)
        assert not (r["base_failed"] and r["kept"])


def test_boilerplate_lines_count_distinct_documents_per_host(spark):
    rng = np.random.default_rng(3)

    def prose(n):
        return " ".join("".join(rng.choice(list("abcdefghij"), 6)) for _ in range(n))

    menu = "\n".join(prose(8) for _ in range(4))
    links = [prose(6) for _ in range(60)]
    body = "\n".join(prose(9) for _ in range(6))
    # pages of links that many others have too, and hardly more
    rows = [(k, "pages", "\n".join([*rng.permutation(links)[:6], prose(2)])) for k in range(400)]
    rows += [(1100 + k, "pages", f"{menu}\n{prose(120)}") for k in range(40)]   # a menu above each article
    rows += [(1200 + k, "other", f"{menu.upper()}\n{prose(2)}") for k in range(5)]  # the menu is rare there
    rows += [(1300 + k, "pages", body.replace(" ", "  ", k % 3)) for k in range(60)]  # copies of one document
    rows += [(1400, None, body)]
    got = {r["doc_id"]: r for r in line_quality.judge_lines(spark.createDataFrame(rows, "doc_id long, host string, text string")).collect()}
    assert not any(got[k]["kept"] for k in range(400))
    assert {(got[1100 + k]["kept"], got[1100 + k]["n_boilerplate"]) for k in range(40)} == {(True, 32)}
    assert all(got[k]["kept"] and got[k]["n_boilerplate"] == 0 for k in got if k >= 1200)


def test_boilerplate_is_found_however_many_pages_carry_it(spark):
    rng = np.random.default_rng(4)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefghij"), (50_000, 6))])

    def prose(n):
        return " ".join(rng.choice(words, n))

    links = np.array([prose(6) for _ in range(60)])
    rows = [(k, "links", "\n".join([*rng.permutation(links)[:6], prose(2)])) for k in range(40_000)]
    menu = prose(30)
    rows += [(50_000 + k, "menu", f"{menu}\n{prose(120)}") for k in range(100)]
    rows += [(60_000 + k, "menu", rows[-1][2]) for k in range(3_000)]  # copies of one of the pages
    article = prose(150).split()
    for k in range(3_000):  # near copies: some words of one article replaced
        edited = np.array(article)
        edited[rng.choice(150, 3, replace=False)] = rng.choice(words, 3)
        rows.append((70_000 + k, "edited", "\n".join(" ".join(edited[i:i + 10]) for i in range(0, 150, 10))))
    judged = line_quality.judge_lines(spark.createDataFrame(rows, "doc_id long, host string, text string"))
    got = {tuple(r)[:3] for r in judged.select("host", "kept", "n_boilerplate").distinct().collect()}
    assert got == {("links", False, 36), ("menu", True, 30), ("edited", True, 0)}


def test_verdicts_do_not_depend_on_the_number_of_partitions(spark):
    """Pages so alike that it depends on their order how many of them are no near copies."""
    rng = np.random.default_rng(6)
    words = np.array(["".join(w) for w in rng.choice(list("abcdefghij"), (9_000, 6))])
    rows = []
    for host in range(60):
        template = [" ".join(rng.choice(words, 12)) for _ in range(7)]
        rows += [(100 * host + k, f"h{host}", "\n".join([*template, " ".join(rng.choice(words, 60 + host))])) for k in range(45)]
    pages = spark.createDataFrame(rows, "doc_id long, host string, text string")
    found = []
    for n in ("1", "5", "64"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            found.append(sorted(tuple(r) for r in line_quality.judge_lines(pages).select("doc_id", "kept", "n_boilerplate").collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len({n for _, _, n in found[0]}) > 1
    assert found[0] == found[1] == found[2]


def test_repeats_are_removed(texts, docs):
    got = {r["doc_id"]: r for r in substrings.remove_repeats(docs.withColumn("row_note", F.lit("x"))).collect()}
    for (i, text), (n, removed, kept) in zip(sorted(texts), brute.repeated_words(texts)):
        assert (got[i]["n_words"], got[i]["n_removed"]) == (n, removed)
        assert brute.split_words(got[i]["kept_text"]) == kept.split(" ") if kept else not brute.split_words(got[i]["kept_text"])
        if not removed:
            assert got[i]["kept_text"] == (text or "")


@pytest.mark.parametrize("ranges", ["4", "60"])
def test_equal_rows_count_as_one_document(spark, ranges):
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, text)] * 3 + [(2, text)] * 2 + [(None, other)] * 2 + [(3, f"{other} {other}")] * 2 + [(4, f"new {text}")]
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        got = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept_text"].strip()) for r in got) == [
        (0, 40, 0, other)] * 2 + [(1, 40, 0, text)] * 3 + [(2, 40, 40, "")] * 2 + [(3, 80, 80, "")] * 2 + [(4, 41, 40, "new")]


def test_difference_cover_aligns_any_two_positions():
    cover = set(substrings.COVER)
    for i in range(substrings.PERIOD):
        for j in range(substrings.PERIOD):
            assert any((i + s) % substrings.PERIOD in cover and (j + s) % substrings.PERIOD in cover
                       for s in range(substrings.PERIOD))


def test_simhash_groups(texts, docs):
    prints = [(i, brute.simhash(t)) for i, t in texts]
    labels = brute.groups(prints)
    got = {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (x, labels[i]) for i, x in prints}


def test_positional_bytes_guarantee_a_shared_posting():
    triples = [set(t) for t in simhash.posting_positions()]
    from itertools import combinations
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_chains_of_near_fingerprints_are_joined(spark):
    rng = np.random.default_rng(5)
    prints, value = [], 0x0123456789ABCDEF
    for k in range(300):  # a chain in steps of four bits, and unrelated fingerprints between
        for bit in rng.choice(64, 4, replace=False):
            value ^= 1 << int(bit)
        prints += [value, int(rng.integers(0, 1 << 63))]
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    from rowtide.llm.components import connected_components
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "bits long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    labels = brute.groups(list(enumerate(prints)))
    sizes = {}
    for i, s in enumerate(signed):
        sizes.setdefault(labels[i], set()).add(found.get(s, s))
    assert all(len(names) == 1 for names in sizes.values())
    assert len({n for names in sizes.values() for n in names}) == len(sizes)


def test_empty_tables(spark, docs):
    none = docs.limit(0).withColumn("host", F.lit("h"))
    assert substrings.remove_repeats(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert line_quality.judge_lines(none).count() == 0
