"""Score how good the texts of a corpus are, learning from labelled ones.

The classifier is a support vector machine on Naive Bayes features:

1. A text is described by which word n-grams (one to three words) and which three-byte
   sequences it holds; how often does not matter.  A word equal to the one before it is
   written as a repeat mark, so that stuttering text looks alike whatever it repeats.
2. Each n-gram is scaled by its class log-count ratio: how much more often good texts hold
   it than bad ones.  A text's features have length 1, so long texts count like short ones.
3. A linear hinge-loss model is fitted to them by dual coordinate descent: one text after
   another, the text's multiplier moves to its best value while all others stay.
4. Labelled texts kept out of that fit turn distances from the boundary into probabilities.

The fit uses a bounded sample of the labelled texts and leaves two numbers per bucket of hashed
n-grams, which are sent to all tasks.  Every text is scored whole, in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.hashing import blocks, mix, split_words
from txnscope.llm.tables import documents, read_table, stored

#: N-grams are hashed into this many buckets (a power of two).
BUCKET_BITS = 18
WORDS = 3
#: The fit takes about so many labelled texts, and fewer if they hold more n-grams than this in total.
FIT_TEXTS, FIT_NGRAMS = 5_000, 10_000_000
#: Bound on a text's multiplier, passes over the texts, and one in so many texts kept for calibration.
COST, PASSES, CALIBRATE = 1.0, 12, 5
GOOD_FROM = 0.3
_REPEAT, _SPREAD = np.uint64(1), np.uint64(0x9E3779B97F4A7C15)


def text_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, as (number of the text, bucket) pairs in order."""
    words = split_words(texts)
    counts = np.diff(words.first)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    tokens = words.hashes()
    again = (tokens[1:] == tokens[:-1]) & (owner[1:] == owner[:-1])
    tokens[1:][again] = _REPEAT
    found, gram = [], tokens
    for size in range(1, WORDS + 1):
        if size > 1:
            gram = mix(gram[:-1] * np.uint64(3) + tokens[size - 1 :])
        inside = owner[: len(gram)] == owner[size - 1 :]
        found.append((owner[: len(gram)][inside], gram[inside]))
    # Three bytes from the first word's start to the last word's end; they may span white space.
    starts, ends = (np.append(edge, 0)[at] for edge, at in ((words.start, words.first[:-1]), (words.end, words.first[1:] - 1)))
    sizes = np.where(counts > 0, np.maximum(ends - starts - 2, 0), 0)
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    data = words.data.astype(np.uint32)
    found.append((np.repeat(np.arange(len(texts), dtype=np.uint64), sizes), (data[at] << 16 | data[at + 1] << 8 | data[at + 2]).astype(np.uint64)))
    bits = np.uint64(BUCKET_BITS)
    key = np.concatenate([text << bits | gram * _SPREAD >> np.uint64(64 - BUCKET_BITS) for text, gram in found])
    key.sort()
    key = key[np.append(True, key[1:] != key[:-1])] if len(key) else key
    return (key >> bits).astype(np.int64), (key & np.uint64(2**BUCKET_BITS - 1)).astype(np.int64)


@dataclass
class QualityModel:
    """``weight`` and ``square`` of each bucket, the bias, and the slope and offset of the calibration."""

    weight: np.ndarray
    square: np.ndarray
    bias: float
    slope: float
    offset: float

    def distance(self, texts: pa.Array) -> np.ndarray:
        """Signed distance of each text from the boundary; texts without an n-gram lie at the bias."""
        owner, bucket = text_ngrams(texts)
        total, length = (np.bincount(owner, values[bucket], minlength=len(texts)) for values in (self.weight, self.square))
        return total / np.sqrt(np.maximum(length, 1e-12)) + self.bias

    def score(self, texts: pa.Array) -> np.ndarray:
        return _logistic(self.slope * self.distance(texts) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def log_count_ratios(buckets: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Per bucket, the logarithm of its share among the n-grams of good texts over that among those of bad texts."""
    shares = []
    for label in (True, False):
        own = [b for b, g in zip(buckets, good, strict=True) if g == label]
        counts = 1.0 + np.bincount(np.concatenate(own), minlength=2**BUCKET_BITS)
        shares.append(counts / counts.sum())
    return np.log(shares[0] / shares[1])


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, size: int, cost: float = COST, passes: int = PASSES) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with the least hinge loss; rows are (places, values) of length 1.

    The bias is the weight of one more feature that every row has.
    """
    weights, bias = np.zeros(size), 0.0
    multiplier, sign = np.zeros(len(rows)), np.where(good, 1.0, -1.0)
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            places, values = rows[i]
            slack = sign[i] * (weights[places] @ values + bias) - 1
            best = min(max(multiplier[i] - slack / (values @ values + 1), 0.0), cost)
            step = (best - multiplier[i]) * sign[i]
            if step:
                weights[places] += step * values
                bias += step
                multiplier[i] = best
    return weights, bias


def _calibration(distance: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels, by Newton's method on smoothed labels."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.column_stack([distance, np.ones(len(distance))])
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(x @ found)
        curve = (x * np.maximum(p * (1 - p), 1e-9)[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (target - p) - 1e-6 * found)
        found = found + np.clip(step, -5, 5)
    return max(found[0], 0.0), found[1]


def fit_quality(buckets: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit a model to texts given by their distinct buckets.  If all texts have one label, every text gets one score."""
    kept = np.arange(len(good)) % CALIBRATE == 0
    if min(good[~kept].sum(), (~good[~kept]).sum()) == 0 or not kept.any():
        chance = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(2**BUCKET_BITS), np.zeros(2**BUCKET_BITS), 0.0, 0.0, float(np.log(chance / (1 - chance))))
    ratio = log_count_ratios([b for b, k in zip(buckets, kept, strict=True) if not k], good[~kept])
    rows = [(b, ratio[b] / max(np.sqrt(ratio[b] @ ratio[b]), 1e-6)) for b in buckets]
    weights, bias = dual_coordinate_descent([r for r, k in zip(rows, kept, strict=True) if not k], good[~kept], len(ratio))
    distance = np.array([weights[places] @ values + bias for places, values in rows])
    return QualityModel((weights * ratio).astype(np.float32), (ratio * ratio).astype(np.float32), bias, *_calibration(distance[kept], good[kept]))


def _ngram_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches):
        owner, bucket = text_ngrams(block.column("text"))
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(block.num_rows + 1)), pa.int32()), pa.array(bucket, pa.int32()))
        yield pa.RecordBatch.from_arrays([block.column("share"), block.column("good"), lists], ["share", "good", "buckets"])


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model to docs (doc_id bigint, text string) and labels (doc_id bigint, quality int: 1 good, 0 bad).

    Labels with another quality, without an id or without a document are ignored.  The texts with the
    smallest hashed ids are used, so the same tables give the same model.
    """
    share = ((F.xxhash64("doc_id").cast("double") + 2.0**63) / 2.0**64).alias("share")
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", share, (F.col("quality") == 1).alias("good")).distinct()
    chosen = usable.where(F.col("share") * usable.count() <= FIT_TEXTS)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "share", "good")
    sample = stored(sample.mapInArrow(_ngram_lists, "share double, good boolean, buckets array<int>"), "quality-sample")
    total = sample.agg(F.sum(F.size("buckets").cast("bigint")), F.max("share")).first()
    if total[0] and total[0] > FIT_NGRAMS:
        sample = sample.where(F.col("share") <= total[1] * FIT_NGRAMS / total[0])
    rows = sample.orderBy("share", "good", F.hash("buckets")).toArrow()
    buckets = [row.values.to_numpy() for row in rows.column("buckets")]
    return fit_quality(buckets, rows.column("good").to_numpy(zero_copy_only=False).astype(bool))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely good) of every row of docs (doc_id bigint, text string).

    NULL and empty texts have no n-grams; they all get the score at the model's bias.  Repeated rows
    each keep their result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(shared.value.score(block.column("text")))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")


def held_out() -> Column:
    """Marks the fifth of documents whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality of each document, by a model that learns from four fifths of the labels."""
    docs = documents(spark, sf_dir)
    model = learn_quality(docs, read_table(spark, sf_dir, "labels").where(~held_out()))
    scored = score_quality(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
