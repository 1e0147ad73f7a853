"""Fingerprints and their likeness against a plain version, on made-up texts."""

import random
import re

from pyspark.sql import functions as F

from txnscope.llm import spot_signatures
from txnscope.llm.spot_signatures import CHAIN, FEW_CHAINS

COMMON = ["the", "und"]


def chains(text: str) -> set[tuple]:
    """The chains of a text: for each anchor, the content words after it; for few chains, those after every word."""
    words = re.sub(r"[^\w]+", " ", text.lower()).split()
    content = [len(w) > 2 and w not in COMMON for w in words]
    starts = [i for i, c in enumerate(content) if c and (i == 0 or not content[i - 1])]

    def follow(i: int) -> tuple:
        # A chain reaches over at most CHAIN stretches of content words.
        kept, stretches = [], 1
        for j in range(i, len(words)):
            if content[j]:
                kept.append(words[j])
            elif content[j - 1]:
                stretches += 1
            if len(kept) == CHAIN or stretches > CHAIN:
                break
        return tuple(kept)

    found = {follow(i) for i in starts}
    if len(found) < FEW_CHAINS:
        found |= {tuple(words[i : i + CHAIN]) for i in range(len(words))}
    return found


def made_up(seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "und", "is", "a", *(f"word{i}" for i in range(9))]) for _ in range(draw.randint(0, 40)))


def test_likeness_matches_plain_sets(spark):
    texts = [made_up(i // 2) + " tail" * (i % 2) for i in range(120)] + ["", "the", "the und the", "one two three", "one two four", "The, und! word1"]
    pairs = [(texts[i], texts[(i * 7 + 1) % len(texts)]) for i in range(len(texts))] + list(zip(texts, texts[1:], strict=False))
    df = spot_signatures.with_signatures(spark.createDataFrame(pairs, "a string, b string"), COMMON, "a", "b")
    rows = df.select("a", "b", F.size("a_set").alias("n"), spot_signatures.likeness(F.col("a_set"), F.col("b_set")).alias("near")).collect()
    for r in rows:
        a, b = chains(r.a), chains(r.b)
        assert r.n == len(a), r
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-9, r


def test_long_rows_of_common_words_and_texts_without_any(spark):
    opening = "same opening words"
    texts = ["the " * 100_000, "a " * 100_000 + "end", f"{opening} then apples", f"{opening} then oranges"]
    found = spot_signatures.with_signatures(spark.createDataFrame([(t,) for t in texts], "text string"), COMMON, "text").select("text_set").collect()
    assert len({tuple(r.text_set) for r in found}) == 4


def test_neighbours_in_any_spread_of_ids(spark):
    draw = random.Random(1)
    ids = [*range(3000), *(draw.randint(-(2**63), 2**63 - 1) for _ in range(3000)), *range(2**40, 2**40 + 3000), None]
    docs = spark.createDataFrame([(i, f"text of {i}") for i in ids], "doc_id bigint, text string")
    ordered = sorted((i for i in ids if i is not None), reverse=True) + [None]
    follows = dict(zip(ordered, ordered[1:] + ordered[:1], strict=True))
    assert {r.doc_id: r.next_text for r in spot_signatures.with_next_text(docs).collect()} == {i: f"text of {n}" for i, n in follows.items()}
    sizes = docs.groupBy(spot_signatures._id_blocks(docs).alias("b")).count().agg(F.max("count"), F.count("b")).first()
    assert sizes[0] <= 4 * spot_signatures.BLOCK_DOCUMENTS and sizes[1] < len(ids) / 20


def test_common_words_come_from_the_corpus(spark):
    docs = spark.createDataFrame([(f"kala{i} ja mina olen uus{i} olen",) for i in range(2000)] + [(None,)], "text string")
    assert spot_signatures.common_words(docs) == ["mina", "olen"]
    assert spot_signatures.common_words(docs.limit(0)) == []
