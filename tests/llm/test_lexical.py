"""Ranked lexical search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from ringlake.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(docs, items, top):
    counted = [(i, Counter(terms_of(t))) for i, t in docs if i is not None and terms_of(t)]
    n_docs, n_terms = len(counted), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(terms_of(text))
    rows = []
    for item, terms in asked.items():
        scores = []
        for i, c in counted:
            damping = 100 - 50 + (50 * c.total() * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * ((1000000000 * c[t]) // (1000 * c[t] + 20 * damping)) for t in terms if c[t])
            scores += [(-score, i)] if score > 0 else []
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return Counter(rows)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    words = [f"{a}{b}" for a in ("sea", "Wind", "über", "12", "日本", "q") for b in ("", "s", "Er", "7")]
    docs = [(i, " ".join(draw.choices(words, weights=range(1, 25), k=draw.randrange(1, 60)))) for i in range(600)]
    docs += [(i, docs[i % 7][1]) for i in range(600, 700)]
    docs += [(700, None), (701, ""), (702, "-- !"), (703, "sea " * 5000), (None, "sea wind"), (5, docs[5][1]), (5, "Winds sea.")]
    items = [(i, " ".join(draw.choices(words, k=9))) for i in range(12)]
    return docs, items + [(20, None), (21, "unheard-of"), (None, "SEA q"), (3, "7 qs"), (3, "7 qs")]


@pytest.mark.parametrize("query_bytes", [1 << 20, 120])
def test_search_equals_scoring_all(spark, texts, query_bytes):
    docs = spark.createDataFrame([(*d, "clash") for d in texts[0]], "doc_id long, text string, terms string")
    items = spark.createDataFrame(texts[1], "item_id int, text string")
    got = lexical.search(docs, items, top=20, query_bytes=query_bytes)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == expected(*texts, 20)


def test_blocks_below_the_best_are_skipped(texts):
    import numpy as np
    docs = [Counter(terms_of(t)) for _, t in texts[0][:600]]
    names = sorted(set().union(*docs))
    number = {t: i for i, t in enumerate(names)}
    ends = np.cumsum([len(c) for c in docs])
    held = np.array([number[t] for c in docs for t in c], np.int32)
    worth = np.array([n * 1000 for c in docs for n in c.values()], np.int32)
    segment = lexical.Segment.unpacked(lexical.build_segment(np.arange(600), lexical.Lists(ends, held, worth), len(names), 8).packed())
    terms, weights = np.array([number["sea"], number["q7"]]), np.ones(len(names), np.int64)
    none = lexical.Best(np.zeros(0, np.int64), np.zeros(0, np.int64))
    best = lexical.search_segment(segment, terms, weights, none, 5)
    scores = sorted(((-1000 * (c["sea"] + c["q7"]), i) for i, c in enumerate(docs)))[:5]
    assert list(zip((-best.scores).tolist(), best.doc_ids.tolist())) == scores
    # With a bar that no summary reaches, no document is scored and nothing changes.
    high = lexical.Best(np.full(5, 10**9), np.arange(5))
    assert lexical.search_segment(segment, terms, weights, high, 5) is high


def test_empty_tables(spark, texts):
    docs = spark.createDataFrame(texts[0], "doc_id long, text string")
    items = spark.createDataFrame(texts[1], "item_id int, text string")
    assert lexical.search(docs.limit(0), items).count() == 0
    assert lexical.search(docs, items.limit(0)).count() == 0
