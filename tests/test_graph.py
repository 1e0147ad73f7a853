"""Graph jobs against brute-force answers on made-up wallets and on the sf0.001 tables."""

from collections import defaultdict, deque

import numpy as np
import pytest

from txnscope.operators import graph


def _txn(spark, pairs):
    rows = [(1, s, r, 1.0, "sale", "Asia", "1", 1, 1, "p", "g", 1.0, "low_risk") for s, r in pairs]
    schema = (
        "timestamp bigint, sending_address string, receiving_address string, amount double, transaction_type string, "
        "location_region string, ip_prefix string, login_frequency int, session_duration int, purchase_pattern string, "
        "age_group string, risk_score double, anomaly string"
    )
    return spark.createDataFrame(rows, schema)


# Made-up wallet names for the tests: a chain, a hub, a self-loop, NULL ends and case-different twins.
PAIRS = [
    ("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"),
    ("h", "x1"), ("h", "x2"), ("x3", "h"), ("x2", "x1"),
    ("solo", "solo"), ("lonely", None), (None, "Z"), ("z", "Q"), ("Q", "z"), ("A", "a"),
]


def _brute(pairs):
    nodes = {a for p in pairs for a in p if a is not None}
    adj = defaultdict(set)
    for s, r in pairs:
        if s is not None and r is not None and s != r:
            adj[s].add(r)
            adj[r].add(s)
    comp = {}
    for start in sorted(nodes):
        if start in comp:
            continue
        seen, dq = {start}, deque([start])
        while dq:
            u = dq.popleft()
            for v in adj[u]:
                if v not in seen:
                    seen.add(v)
                    dq.append(v)
        for v in seen:
            comp[v] = (min(seen), len(seen))
    return comp, adj


def test_components_and_hops_on_made_up_wallets(spark):
    txn = _txn(spark, PAIRS)
    got = {r["address"]: (r["component"], r["component_size"]) for r in graph.connected_components(txn).collect()}
    expected, adj = _brute(PAIRS)
    assert got == expected
    assert graph.busiest_receiver(txn) in {"h", "x1", "x2", "a", "z", "Q", "solo", "b", "c", "d", "Z"}
    hops = {r["address"]: r["hops"] for r in graph.hops_from(txn, "e").collect()}
    assert hops == {"e": 0, "d": 1, "c": 2, "b": 3, "a": 4, "A": 5}


def test_pagerank_matches_dense_power_iteration(spark):
    pairs = [p for p in PAIRS if None not in p] + [("h", "x1"), ("x1", "x1")]
    ranks = {r["address"]: r["rank"] for r in graph.pagerank(_txn(spark, pairs)).collect()}
    nodes = sorted({a for p in pairs for a in p})
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for s, r in pairs:
        weights[index[s], index[r]] += 1
    out = weights.sum(axis=1, keepdims=True)
    walk = np.where(out > 0, weights / np.maximum(out, 1), 1.0 / n)
    google = 0.85 * walk + 0.15 / n
    x = np.full(n, 1.0 / n)
    for _ in range(3000):
        x = google.T @ x
    assert set(ranks) == set(nodes)
    assert sum(ranks.values()) == pytest.approx(1.0, abs=1e-12)
    for a in nodes:
        assert ranks[a] == pytest.approx(x[index[a]], rel=1e-9)


def test_components_on_sample_tables(spark, sf001):
    sf0001 = sf001.replace("sf0.01", "sf0.001")
    txn = spark.read.parquet(f"{sf0001}/txn.parquet")
    pairs = [(r[0], r[1]) for r in txn.select("sending_address", "receiving_address").collect()]
    got = {r["address"]: (r["component"], r["component_size"]) for r in graph.connected_components(txn).collect()}
    expected, _ = _brute(pairs)
    assert got == expected


def test_hops_reach_the_end_of_a_long_chain(spark):
    from txnscope.operators.graph import hops_from

    chain = [(f"w{i:02}", f"w{i + 1:02}") for i in range(12)]
    txn = spark.createDataFrame(chain, "sending_address string, receiving_address string")
    assert {r["address"]: r["hops"] for r in hops_from(txn, "w00").collect()} == {f"w{i:02}": i for i in range(13)}


def test_links_hold_wallet_numbers_instead_of_addresses(spark):
    txn = _txn(spark, PAIRS)
    wallets = graph.numbered_wallets(txn)
    edges = graph.undirected_edges(txn, wallets)
    assert dict(edges.dtypes) == {"a": "bigint", "b": "bigint"}
    names = {r["id"]: r["address"] for r in wallets.collect()}
    expected = {frozenset(p) for p in PAIRS if None not in p and p[0] != p[1]}
    assert sorted(sorted(names[n] for n in edge) for edge in edges.collect()) == sorted(sorted(p) for p in expected)
    assert [tuple(r) for r in graph.hops_from(txn, "unknown").collect()] == [("unknown", 0)]


def test_similar_senders_are_compared_by_wallet_numbers(spark, monkeypatch):
    from txnscope.operators import similar_senders

    written, stored = {}, similar_senders.stored

    def recorded(df, purpose):
        written[purpose] = {dtype for _, dtype in df.dtypes}
        return stored(df, purpose)

    monkeypatch.setattr(similar_senders, "stored", recorded)
    # Made-up senders: z and B pay the same three receivers, c only two of them.
    txn = _txn(spark, [(s, r) for s, receivers in (("z", "pqr"), ("B", "pqr"), ("c", "pq")) for r in receivers])
    assert [tuple(r) for r in similar_senders.linked_senders(txn).collect()] == [("B", "z", 3, 1.0)]
    assert written and all("string" not in types for types in written.values())
