"""Ranked search against scoring every document, on made-up texts."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from txnscope.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(UPPER))


def brute_force(docs: list[tuple], items: list[tuple], places: int = 20) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in set(items):
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:places], 1)}
    return found


def made_up(rows: int, seed: int) -> list[tuple]:
    draw = np.random.default_rng(seed)
    return [(i, " ".join(f"w{int(x)}" for x in draw.zipf(1.3, draw.integers(1, 60)) % 3000)) for i in range(rows)]


@pytest.mark.parametrize("round_terms", [10**6, 1000])
def test_matches_brute_force(spark, monkeypatch, round_terms):
    odd = [(9001, None), (9002, ""), (9003, "?! ..."), (9004, "Straße w7—w8 \x00W9"), (9005, "w7 " * 5000)]
    copies = [(7000 + i, "w1 w2 w900 w901") for i in range(400)]  # ties for many more places than there are
    docs = made_up(3000, 1) + copies + odd
    items = made_up(40, 2) + [(50, "w900 W900 w901"), (51, None), (52, "not there"), (53, "STRASSE straße"), (3, "w5"), (50, "w900 W900 w901")]
    found = ranked_search.rank_documents(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), spark.createDataFrame(items, "item_id bigint, text string"), round_terms=round_terms)
    assert sorted(map(tuple, found.collect())) == sorted(brute_force(docs, items))


def test_skips_documents_that_cannot_be_ranked():
    import pyarrow as pa

    docs, items = made_up(6000, 3), made_up(20, 4)
    queries = ranked_search.Queries.of([i for i, _ in items], [ranked_search.text_terms(pa.array([t]))[0] for _, t in items])
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in docs]), pa.array([t for _, t in docs])], ["doc_id", "text"])
    postings = list(ranked_search._postings(queries)(iter([batch])))
    rankings = ranked_search.Rankings(queries, 20)
    df = Counter(t for p in postings for row in p.column("terms").to_pylist() for t in row)
    weight = np.array([math.floor(1000 * math.log(12002 / (2 * df[t] + 1))) for t in range(len(queries.terms))])
    for shard in ranked_search._shards(iter(postings), weight, 6000, 180_000):
        rankings.search(shard, 0)
    holding = sum(1 for _, text in items for _, doc in docs if set(text.split()) & set(doc.split()))
    assert rankings.scored < holding / 2


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{key} bigint, text string") for key in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert ranked_search.rank_documents(docs, items).count() == 0
    assert ranked_search.rank_documents(docs, one).count() == 0
    assert ranked_search.rank_documents(one.withColumnRenamed("item_id", "doc_id"), items).count() == 0
