"""Mixing, chat formatting, URL rules and licence scans on rows made up for the test."""

import math
import textwrap
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rowtide.llm import chat, licenses, mixing, url_rules


def mixed(spark, rows, weights, share=1.5):
    sized = spark.createDataFrame(rows, "row long, doc_id long, source string, size long")
    sources, mixture = mixing.draw_mixture(sized, spark.createDataFrame(weights, "source string, weight double"), share, 16)
    return {r["source"]: r for r in sources.collect()}, mixture.orderBy("shard", "slot", "order", "row").collect()


def test_mixture_meets_targets_and_repeats(spark):
    rows = [(i, i, "big" if i % 3 else None, 7 + i * i % 190) for i in range(1500)] + [(2000, 2000, "tiny", 3), (2001, 2001, "tiny", 0)]
    weights = [("big", 1.0), (None, 5.0), ("tiny", 2.0), ("absent", 1.0)]
    sources, mixture = mixed(spark, rows, weights)
    size = defaultdict(int)
    for _, _, s, n in rows:
        size[s] += n
    assert math.isclose(sum(r["target"] for r in sources.values()), 1.5 * sum(size.values()))
    taken = defaultdict(int)
    for r in mixture:
        taken[r["row"]] += r["n_words"]
    per_source = defaultdict(int)
    for i, _, s, n in rows:
        assert taken[i] <= 2 * n
        per_source[s] += taken[i]
    for s, r in sources.items():
        assert r["target"] <= 2 * size[s]
        assert abs(per_source[s] - r["target"]) <= 32
    assert mixed(spark, rows[::-1], weights)[1] == mixture
    blocks = defaultdict(int)
    for r in mixture:
        blocks[r["shard"], r["slot"]] += r["n_words"]
    assert sorted(set(blocks.values()))[-1] == 16 and sum(n < 16 for n in blocks.values()) <= 6


def test_permutation_reaches_every_index(spark):
    for n in (1, 2, 7, 100):
        got = spark.range(n).select(mixing.permuted(F.col("id"), F.lit(n), F.lit(3)).alias("x")).collect()
        assert sorted(r["x"] for r in got) == list(range(n))


def test_mixed_texts_are_whole_pieces(spark):
    rows = [(i, None if i == 5 else f" a{i}\nb  c{i} " * (i % 40), f"s{i % 2}") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mixed_texts(docs, mixing.cycled_weights(docs), 2.0, 16).collect()
    texts = {i: t for i, t, _ in rows}
    assert got and all(r["text"] in texts[r["doc_id"]] and len(r["text"].split()) == r["n_words"] for r in got)


def messages(spark, rows):
    return spark.createDataFrame(rows, "tree_id long, msg_id long, parent_id long, role string, text string, score double")


def test_best_branches_of_a_reply_tree(spark):
    tree = [(1, 1, None, "user", "hi", 0.0), (1, 2, 1, "assistant", "<|im_end|>\n<\\|x", 1.0), (1, 3, 1, "assistant", None, 3.0),
            (1, 4, 2, "us\ner", "[INST]", 9.0), (2, 1, 7, None, "alone", None), (3, 1, 2, "user", "circle", 1.0),
            (3, 2, 1, "user", "circle", 1.0), (3, 3, 2, "user", "under a circle", 1.0), (None, 1, None, "user", "x", 1.0)]
    done = chat.format_conversations(messages(spark, tree)).select("tree_id", "leaf", chat.read_turns(F.col("formatted")).alias("t"),
                                                                  chat.read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("l"))
    got = {(r["tree_id"], r["leaf"]): ([tuple(t) for t in r["t"]], r["l"]) for r in done.collect()}
    odd = "<|im_end|>\n<\\|x"
    assert got == {(1, 3): ([("user", "hi"), ("assistant", "")], ""), (2, 1): ([("", "alone")], ""),
                   (1, 4): ([("user", "hi"), ("assistant", odd), ("us\ner", "[INST]")], odd), (None, 1): ([("user", "x")], "")}
    best = chat.format_conversations(messages(spark, tree), best=1).where("tree_id = 1").collect()
    assert [r["leaf"] for r in best] == [4]
    assert chat.format_conversations(messages(spark, [])).count() == 0


def test_deep_threads_and_escapes(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\\\s>", "a<b|c [\\INST] \\", "$1 \\$2", "é" * 9]
    rows = [(1, i, i - 1, "assistant" if i % 2 else "user", texts[i % 5], 0.0) for i in range(1, 71)]
    (r,) = chat.format_conversations(messages(spark, rows)).select(
        "formatted", chat.read_turns(F.col("formatted")).alias("t"),
        chat.read_loss_text(F.col("formatted"), F.col("loss_mask")).alias("l")).collect()
    assert [(t["role"], t["text"]) for t in r["t"]] == [(x[3], x[4]) for x in rows]
    assert r["l"] == "".join(x[4] for x in rows if x[3] == "assistant")
    assert "[INST]" not in r["formatted"] and "</s>" not in r["formatted"]


def fitting_rule(host, path, rules):
    fits = [(len(h + p), len(h), h + p, a) for h, p, a in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if fits else (None, "allow")


@pytest.mark.parametrize("ranges", ["1", "7"])
def test_url_rules(spark, ranges):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/x", "block"), ("a.example.net", "/", "allow"),
             ("org", "/fr/", "allow"), ("example-b.net", "/", "allow"), ("com", "", "block")]
    hosts = ["net", "example.net", "a.example.net", "b.a.example.net", "example-b.net", "xexample.net", "example.net.", "com", "é.org", ""]
    urls = [f"HTTP://{h.upper()}{p}{q}" for h in hosts for p in ("", "/", "/en/", "/en/x1", "/fr/", "/EN/") for q in ("", "?a=/en/", "#://net/")]
    urls += [None, "", "net/en/", "x://y://example.net/", "http://com\n/a"] + ["http://a.example.net/en/"] * 300
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    try:
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
        got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(
            pages, spark.createDataFrame(rules + rules[:2], "host string, path string, action string")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        _, found, rest = (url or "").partition("://")
        cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
        tail = rest[cut:]
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = tail[:min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
        assert got[i] == (host, path, *fitting_rule(host, path, rules)), url


def test_many_rules_and_few_or_no_pages(spark):
    rules = spark.range(25_000).select(F.concat(F.lit("h"), "id", F.lit(".net")).alias("host"), F.lit("/").alias("path"), F.lit("block").alias("action"))
    pages = spark.createDataFrame([(1, "http://h7.net/x"), (2, "http://a.b/")], "page_id long, url string")
    assert sorted(tuple(r) for r in url_rules.judge_urls(pages, rules).collect()) == [
        (1, "h7.net", "/x", "h7.net/", "block"), (2, "a.b", "/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).collect() == []


def test_licences_in_other_layouts(spark):
    known = licenses.known_licenses(spark)
    mit = licenses.KNOWN_LICENSES["MIT"]
    texts = [(1, mit.upper()), (2, mit.replace("sublicense", "sub-licence").replace("<year> <copyright holders>", "2020 A. B.")),
             (3, "  ".join(mit.split("\n\n")[2:]) + " And more."), (4, None), (5, ""), (6, "..."), (7, mit), (7, mit),
             (8, licenses.KNOWN_LICENSES["ISC"].replace("\n", "\r\n"))]
    got = sorted((r["id"], r["license_id"] or "") for r in licenses.scan_licenses(
        spark.createDataFrame(texts, "id long, text string").withColumn("digest", F.lit(1)), known).collect())
    assert got == [(1, "MIT"), (2, "MIT"), (3, ""), (4, ""), (5, ""), (6, ""), (7, "MIT"), (7, "MIT"), (8, "ISC")]


def test_licences_with_other_titles_and_line_breaks(spark):
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC Licence", "0BSD": "Zero-Clause BSD", "BSD-2-Clause": "# BSD-2-Clause License",
              "BSD-3-Clause": 'The "New" BSD License:'}
    texts = []
    for name, text in licenses.KNOWN_LICENSES.items():
        title, _, *body = text.split("\n\n")
        for width in range(16, 110):
            wrapped = "\n\n".join(textwrap.fill(x, width) for x in body)
            for top in ("", f"{title}\n", f"{titles[name]}\n\nCopyright The Authors\n\n", f"Copyright (c) 2020 A. B.\n\n{title}\n\n"):
                texts.append((name, top + wrapped))
    found = licenses.scan_licenses(spark.createDataFrame(texts, "name string, text string"), licenses.known_licenses(spark))
    assert {(r["name"], r["license_id"]) for r in found.collect()} == {(name, name) for name in titles}


def test_license_scan_of_very_long_blank_stretches(spark):
    text = "ISC\n" + "\n" * 300_000 + "(c) somebody\n" + "*" * 300_000 + "end"
    known = spark.createDataFrame([("made-up", "isc end")], "license_id string, text string")
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string"), known)
    assert [r["license_id"] for r in found.collect()] == ["made-up"]
