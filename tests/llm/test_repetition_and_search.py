"""Periodic runs, shared lines and ranked search against brute-force versions.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm import ball_search, line_dedup, periodic_runs

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def all_runs(words, min_length, min_exponent):
    """Every maximal stretch with a period, found by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start >= period:
                found.setdefault((start, end + period), period)
            start = end + 1
    runs = [(start, end - start, period) for (start, end), period in found.items() if end - start >= max(min_length, min_exponent * period)]
    return sorted(runs, key=lambda run: (run[0], run[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=50), st.integers(1, 9), st.integers(0, 40), st.sampled_from([(2, 2), (6, 4), (5, 3)]))
def test_runs_of_any_sequence(words, period, length, limits):
    words = words + [(words or [0])[i % period % len(words or [0])] for i in range(length)]
    start, size, found = periodic_runs.runs(np.array(words, np.int64), *limits)
    assert list(zip(start.tolist(), size.tolist(), found.tolist(), strict=True)) == all_runs(words, *limits)


def test_runs_and_collapsed_texts_of_documents(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "a", "buy now " * 9, "é x\té x  " * 4 + "end", "go " * 20_000, "x" * 300_000, "same same same same same"]
    for _ in range(80):
        words = [rng.choice("abcde") for _ in range(rng.randrange(1, 60))]
        texts.append("".join(word + rng.choice((" ", "\n", " \t")) for word in words + words[-3:] * rng.randrange(9)))
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts + texts[:9])], "doc_id bigint, text string, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert len(found) == len(texts) + 9
    for i, text in enumerate(texts + texts[:9]):
        words = SPACED.findall(text or "")
        runs = all_runs(words, 6, 4) if len(words) < 1000 else [(0, len(words), 1)]
        repeated = {at for start, length, period in runs for at in range(start + period, start + length)}
        longest = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
        wanted = (*longest, 1000 * longest[1] // longest[2]) if longest else (None,) * 4
        row = found[i]
        assert (row.n_runs, row.n_words) == (len(runs), len(words))
        assert (row.start, row.length, row.period, row.exponent_milli) == wanted
        assert row.runs_sha256 == sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == sha256(" ".join(w for at, w in enumerate(words) if at not in repeated).encode()).hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
    assert periodic_runs.find_runs(docs).columns == ["doc_id", "text", "n_words", "runs", "collapsed_text"]


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(8)
    shared = ["Home | About", "  HOME | about\t", "© 2020 Ärzte", "© 2020 ärzte", "", " ", "Cookies\r", "terms "]
    pages = [None, "", "\n", "\n\n", "line\n" * 3000, "Cookies"] + ["Home | About\nonly this page\nHome | About"] * 12
    for i in range(60):
        pages.append("\n".join(rng.choice(shared) if rng.random() < 0.5 else f"text {rng.randrange(90)}" for _ in range(rng.randrange(1, 12))))
    return pages


def kept_lines(pages, min_documents, min_length=1):
    keys = [[lower(line.strip(" \t\n\v\f\r")) for line in (page or "").split("\n")] for page in pages]
    documents = Counter(key for page in keys for key in set(page) if len(key) >= min_length)
    return [[line for line, key in zip((page or "").split("\n"), page_keys, strict=True) if documents[key] < min_documents] for page, page_keys in zip(pages, keys, strict=True)]


@pytest.mark.parametrize("sent", [100_000, 3])
def test_lines_that_many_documents_share(spark, pages, monkeypatch, sent):
    """Also with so many shared lines that they can't be sent to every task."""
    monkeypatch.setattr(line_dedup, "BROADCAST_ROWS", sent)
    monkeypatch.setattr("carelake.llm.tables.BROADCAST_ROWS", sent)
    docs = spark.createDataFrame(list(enumerate(pages)), "n_lines bigint, text string").withColumn("doc_id", F.col("n_lines"))
    found = {r.doc_id: r for r in line_dedup.mark_repeated_lines(docs, min_documents=10).collect()}
    for i, kept in enumerate(kept_lines(pages, 10)):
        n_lines = len((pages[i] or "").split("\n"))
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_text or "") == (n_lines, n_lines - len(kept), "\n".join(kept))
    assert found[0].kept_text is None
    assert line_dedup.mark_repeated_lines(docs.limit(0)).count() == 0
    cleaned = line_dedup.drop_repeated_lines(docs, min_documents=10)
    assert cleaned.columns == docs.columns and cleaned.count() == len(pages)


def test_line_index_over_many_batches(spark, pages, tmp_path):
    """Batches that arrive one after another give the counts of all together, in few runs."""
    for batch in range(9):
        index = line_dedup.LineIndex(spark, f"{tmp_path}/index", min_documents=12, merged_at_once=2)
        part = spark.createDataFrame([(i, t) for i, t in enumerate(pages) if i % 9 == batch], "doc_id bigint, text string")
        marked = line_dedup.mark_repeated_lines(part, batches=1, index=index)
        assert marked.count() == part.count()
    assert [run[:2] for run in index.runs()] == [(0, 7), (8, 8)]
    keys = Counter(key for page in pages for key in {lower(line.strip(" \t\n\v\f\r")) for line in (page or "").split("\n")} - {""})
    assert index.repeated().count() == sum(count >= 12 for count in keys.values())


@pytest.mark.parametrize("words_at_once", [1 << 20, 40])
def test_search_ranks_like_scoring_every_document(spark, monkeypatch, words_at_once):
    """Also with queries in several blocks, and with balls that are divided often."""
    monkeypatch.setattr(ball_search, "QUERY_WORDS", words_at_once)
    monkeypatch.setattr(ball_search, "LEAF_DOCUMENTS", 4)
    rng = random.Random(4)
    kinds = [f"w{i}é" for i in range(150)]
    texts = [None, "", "...", "W1É w1é", "w2é " * 9000, "zzz" * 90_000]
    texts += [" ".join(rng.choices(kinds, [1 / (i + 1) for i in range(150)], k=rng.randrange(1, 60))) for _ in range(250)]
    texts += texts[40:60] * 3
    ids = [None if i % 50 == 49 else i % 290 for i in range(len(texts))]
    items = [(f"q{i}", " ".join(rng.choices(kinds, k=rng.randrange(1, 12)))) for i in range(12)] + [("none", None), ("gap", "?"), (None, "w3é"), ("q1", "w5é, W5é"), ("far", "unknown")]
    words = [LETTERS.findall(lower(text)) for text in texts]
    n, total = sum(map(bool, words)), sum(map(len, words))
    df = Counter(word for text in words for word in set(text))
    wanted = []
    for name, text in items:
        scores = []
        for doc, has in zip(ids, map(Counter, words), strict=True):
            size = sum(has.values())
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * has[w] // (1000 * has[w] + 12 * (75 + 25 * size * n // total))) for w in LETTERS.findall(lower(text)))
            if score:
                scores.append((-score, doc is None, doc or 0))
        wanted += [(name or "", rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scores)[:7], 1)]
    docs = spark.createDataFrame(list(zip(ids, texts, texts, strict=True)), "doc_id bigint, text string, item_id string").repartition(3)
    queries = spark.createDataFrame(items, "item_id string, text string")
    found = [(r.item_id or "", r.rank, r.doc_id, r.score) for r in ball_search.search_documents(docs, queries, most=7).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert ball_search.search_documents(docs.limit(0), queries).count() == ball_search.search_documents(docs, queries.limit(0)).count() == 0
