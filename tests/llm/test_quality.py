"""The quality classifier: its n-grams, its optimum, and how well it does on texts it has not seen."""

import numpy as np
import pyarrow as pa

from txnscope.llm import quality


def test_ngrams_of_each_text_stand_alone():
    texts = ["a b c a b", "", None, "a  b\nc", "é", "go go go go", "ab", "stop stop stop stop"]
    owner, bucket = quality.text_ngrams(pa.array(texts))
    together = [bucket[owner == i].tolist() for i in range(len(texts))]
    assert together == [quality.text_ngrams(pa.array([t], pa.string()))[1].tolist() for t in texts]
    assert together[1] == together[2] == []
    assert all(b == sorted(set(b)) for b in together)
    # "a b c a b" has 3 words, 3 pairs, 3 triples and 7 runs of three bytes, of which "a b" comes twice.
    assert [len(b) for b in together[:1] + together[6:7]] == [3 + 3 + 3 + 6, 1]
    assert len(set(together[5]) & set(together[7])) == 3  # repeat marks: one, two and three in a row


def test_descent_reaches_the_least_hinge_loss():
    draw = np.random.default_rng(3)
    x = draw.normal(size=(60, 4))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    good = x @ [1, -1, 0.5, 0] + 0.3 * draw.normal(size=60) > 0
    weights, bias = quality.dual_coordinate_descent([(np.arange(4), row) for row in x], good, 4, passes=2000)
    sign = np.where(good, 1, -1)

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + np.maximum(0, 1 - sign * (x @ w[:4] + w[4])).sum()

    best = np.append(weights, bias)
    assert all(loss(best) <= loss(best + 0.01 * step) + 1e-6 for step in draw.normal(size=(300, 5)))


def made_up(rows: int) -> tuple[list[tuple], list[tuple]]:
    """Texts of made-up words; bad ones stutter, shout or are full of marks."""
    draw = np.random.default_rng(5)
    docs, labels = [], []
    for i in range(rows):
        words = ["".join(draw.choice(list("abcdefgh"), 4)) for _ in range(draw.integers(5, 80))]
        bad = i % 4
        if bad == 1:
            words = [w for w in words for _ in range(4)]
        elif bad == 2:
            words = [f"{w.upper()}!!" for w in words]
        docs.append((i, " ".join(words), "x"))
        labels.append((i, int(bad not in (1, 2)), None))
    return docs, labels


def test_held_out_texts_and_odd_rows(spark):
    docs, labels = made_up(1200)
    odd = [(5000, None, "x"), (5001, "", None), (5001, "", None), (None, "abcd", "x")]
    frame = spark.createDataFrame(docs + odd, "doc_id bigint, text string, score string")
    known = spark.createDataFrame(labels + [(5000, 0, 1), (None, 1, 1), (3, None, 1), (4, 7, 1), (99999, 0, 0)], "doc_id bigint, quality int, toxic int")
    model = quality.learn_quality(frame, known.where("doc_id is null or doc_id % 5 > 0"))
    found = quality.score_quality(frame, model).collect()
    assert len(found) == len(docs) + len(odd)
    assert len({r.score for r in found if r.doc_id in (5000, 5001)}) == 1
    right = [(r.score >= 0.5) == bool(labels[r.doc_id][1]) for r in found if r.doc_id is not None and r.doc_id < 1200 and r.doc_id % 5 == 0]
    assert np.mean(right) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_labels_of_one_kind_or_none(spark):
    docs = spark.createDataFrame(made_up(30)[0], "doc_id bigint, text string, source string")
    for labels in ([], [(i, 1) for i in range(30)]):
        model = quality.learn_quality(docs, spark.createDataFrame(labels, "doc_id bigint, quality int"))
        assert len({r.score for r in quality.score_quality(docs, model).collect()}) == 1
    assert quality.score_quality(docs.limit(0), model).count() == 0


def test_ranks_held_out_documents_by_their_labels(spark, sf001):
    found = quality.document_quality(spark, sf001).where("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in found if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([s >= quality.GOOD_FROM for s in good]) > 0.95
