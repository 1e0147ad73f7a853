"""Identify the language of texts with character language models.

For each language, an interpolated Kneser-Ney model of order 4 is learned from
labelled texts.  Its n-grams are packed into 64-bit keys and kept in sorted
arrays.  A text gets the language whose model has the lowest cross-entropy per
character.  It is rejected if that entropy lies farther above the language's usual
one than in nearly all of its calibration texts, by a margin, as it does for text in
none of the learned languages.  A few wrong labels do not move that limit.

Models see runs of letters only, in lower case, with one space between words.
The fit uses at most ``TEXTS_PER_LANGUAGE`` texts of each language, so the models
have a bounded size and are sent to all tasks; every text is classified whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.llm.hashing import blocks, text_bytes
from txnscope.llm.splitting import LETTER, LETTER_E, LETTER_L, LETTER_RV, LETTER_STMD, character_classes
from txnscope.llm.tables import documents

ORDER = 4
TEXTS_PER_LANGUAGE = 600
UNKNOWN = "und"
#: A text is rejected beyond this multiple of the excess that this share of the language's calibration
#: texts stays within, which counts as 2 bits per character at least.
SLACK, WITHIN, LEAST_EXCESS = 1.5, 0.9, 2.0
#: Shorter texts vary too much to calibrate with, unless a language has no others.
LEAST_CHARACTERS = 20
_CHARACTER = np.uint64(16)
#: A byte of text takes over 50 bytes of memory while its n-grams are found.
BLOCK_BYTES = 1 << 19


@cache
def _letters() -> np.ndarray:
    """For every code point: its lower-case letter in 16 bits, or 0 if it is no letter."""
    codes = np.flatnonzero(np.isin(character_classes(), (LETTER, LETTER_STMD, LETTER_RV, LETTER_L, LETTER_E)))
    table = np.zeros(len(character_classes()), np.uint64)
    table[codes] = codes % 65521 + 1
    for code in codes[codes < 0x3000]:
        table[code] = ord(chr(code).lower()[0]) + 1
    return table


def character_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The packed n-grams of order 4 of all texts in turn, and each text's bounds among them.

    Every letter and every end of a word gives one; a text without letters gives none.
    """
    data, bounds = text_bytes(texts)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    letters = _letters()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    ends = np.searchsorted(leads, bounds[1:])
    letters = np.insert(letters, ends, np.uint64(0))  # a text's last word ends with it
    ends = ends + np.arange(1, len(ends) + 1)
    keep = letters > 0
    keep[1:] |= letters[:-1] > 0
    bounds = np.concatenate([[0], np.cumsum(keep)[ends - 1]])
    letters = letters[keep]
    grams, size = letters.copy(), len(letters)
    position = np.arange(size) - np.repeat(bounds[:-1], np.diff(bounds))
    for back in range(1, ORDER):
        before = np.zeros(size, np.uint64)
        before[back:] = letters[:-back]
        before[position < back] = 0
        grams |= before << (_CHARACTER * np.uint64(back))
    return grams, bounds


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in sorted keys, and whether each wanted key is there."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Probabilities of the last character of n-grams, interpolated down to a uniform guess."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        self.levels = []
        order = np.argsort(grams)
        keys, counts = grams[order], counts[order].astype(float)
        for n in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            contexts, first, kinds = np.unique(keys >> _CHARACTER, return_index=True, return_counts=True)
            totals = np.add.reduceat(counts, first)
            self.levels.append((keys, counts, contexts, totals, kinds, discount))
            # Lower orders count the different characters that an n-gram follows.
            keys, counts = np.unique(keys & np.uint64(2 ** (16 * (n - 1)) - 1), return_counts=True)
            counts = counts.astype(float)
        self.floor = 1 / (len(self.levels[-1][0]) + 1)

    def probabilities(self, grams: np.ndarray, level: int = 0) -> np.ndarray:
        if level == ORDER:
            return np.full(len(grams), self.floor)
        keys, counts, contexts, totals, kinds, discount = self.levels[level]
        lower = self.probabilities(grams & np.uint64(2 ** (16 * (ORDER - level - 1)) - 1), level + 1)
        at, seen = _find(keys, grams)
        above = np.where(seen, counts[at] - discount, 0)
        at, known = _find(contexts, grams >> _CHARACTER)
        return np.where(known, (above + discount * kinds[at] * lower) / totals[at], lower)


@dataclass
class LanguageModels:
    """Models of several languages, with the costs in bits of all n-grams that any of them has seen."""

    names: list[str]
    models: list[KneserNey]
    grams: np.ndarray
    costs: np.ndarray
    usual: np.ndarray
    excess: np.ndarray

    def calibrate(self, own: np.ndarray, entropy: np.ndarray, size: np.ndarray) -> None:
        """Set each language's usual entropy and excess from texts in language ``own``; one without texts gets the widest limits."""
        measured = np.unique(own)
        for i in measured:
            use = (own == i) & (size >= LEAST_CHARACTERS)
            values = entropy[use if use.any() else own == i]
            self.usual[i] = np.median(values)
            self.excess[i] = max(LEAST_EXCESS, np.quantile(values - self.usual[i], WITHIN, method="lower"))
        if len(measured):
            others = np.setdiff1d(np.arange(len(self.names)), measured)
            self.usual[others], self.excess[others] = self.usual[measured].max(), self.excess[measured].max()

    def _costs(self, grams: np.ndarray) -> np.ndarray:
        return np.stack([-np.log2(m.probabilities(grams)) for m in self.models], axis=1).astype(np.float32)

    def entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Mean bits per character, by text and language, and the number of characters."""
        grams, bounds = character_grams(texts)
        at, known = _find(self.grams, grams)
        costs = self.costs[at]
        if not known.all():
            new, where = np.unique(grams[~known], return_inverse=True)
            costs[~known] = self._costs(new)[where]
        size = np.diff(bounds)
        sums = np.zeros((len(size), len(self.names)))
        if len(grams):
            sums[size > 0] = np.add.reduceat(costs, bounds[:-1][size > 0], axis=0, dtype=np.float64)
        return sums / np.maximum(size, 1)[:, None], size

    def classify(self, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is rejected, for each text."""
        if not self.names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        entropy, size = self.entropies(texts)
        best = entropy.argmin(axis=1)
        every = np.arange(len(best))
        odds = np.exp2((entropy[every, best][:, None] - entropy) * np.minimum(size, 50)[:, None])
        far = entropy[every, best] - self.usual[best] > SLACK * self.excess[best]
        names = [self.names[i] if n else UNKNOWN for i, n in zip(best, size, strict=True)]
        return names, np.where(size > 0, 1 / odds.sum(axis=1), 0.0), far | (size == 0)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, size=BLOCK_BYTES):
        grams, bounds = character_grams(block.column("text"))
        language = pa.array(np.repeat(np.arange(block.num_rows), np.diff(bounds)))
        table = pa.table({"lang": block.column("lang").take(language), "gram": grams.view(np.int64)})
        yield from table.group_by(["lang", "gram"]).aggregate([([], "count_all")]).rename_columns(["lang", "gram", "n"]).to_batches()


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModels:
    """Fit and calibrate models on labelled (doc_id bigint, text string, lang string); NULL texts and labels don't count.

    Of each language, the ``texts_per_language`` texts with the smallest hashed ids are used: four in
    five for the counts, the others for calibration.
    """
    usable = labelled.where("lang is not null and text is not null and doc_id is not null").select("doc_id", "text", "lang")
    # Only the share of hashes that holds about twice the wanted texts is ranked, so a common language does not fill a task.
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    share = (F.xxhash64("doc_id").cast("double") + 2.0**63) / 2.0**64
    low = usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(share * F.col("texts") <= 2 * texts_per_language)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = low.select("doc_id", "lang", place.alias("place")).where(F.col("place") <= texts_per_language)
    sample = usable.join(F.broadcast(chosen), ["doc_id", "lang"])
    counts = (
        sample.where("place % 5 > 0")
        .select("text", "lang")
        .mapInArrow(_gram_counts, "lang string, gram bigint, n bigint")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    language, gram, n = (counts.column(c).to_numpy() for c in ("lang", "gram", "n"))
    names = sorted(set(language))
    gram = gram.view(np.uint64)
    models = [KneserNey(gram[language == name], n[language == name]) for name in names]
    found = LanguageModels(names, models, np.unique(gram), np.empty((0, len(names)), np.float32), np.zeros(len(names)), np.full(len(names), LEAST_EXCESS))
    if not names:
        return found
    found.costs = found._costs(found.grams)
    shared = labelled.sparkSession.sparkContext.broadcast(found)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            entropy, size = shared.value.entropies(block.column("text"))
            own = np.array([names.index(x) if x in names else -1 for x in block.column("lang").to_pylist()])
            use = np.flatnonzero((own >= 0) & (size > 0))
            yield pa.RecordBatch.from_arrays([pa.array(own[use]), pa.array(entropy[use, own[use]]), pa.array(size[use])], ["own", "entropy", "size"])

    measured = sample.where("place % 5 = 0").select("text", "lang").mapInArrow(measure, "own bigint, entropy double, size bigint").toArrow()
    found.calibrate(*(measured.column(c).to_numpy() for c in ("own", "entropy", "size")))
    return found


def classify_texts(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """doc_id, lang_pred, score (0 to 1) and rejected of every row of docs (doc_id bigint, text string).

    lang_pred is a learned language, or "und" for texts without a letter (NULL and empty ones too),
    which have score 0.  The score is the language's share of the likelihood, over at most 50
    characters.  Repeated rows each keep their result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            names, score, rejected = shared.value.classify(block.column("text"))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(classify, "doc_id bigint, lang_pred string, score double, rejected boolean")


def in_known_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of docs, all columns unchanged, whose text is in a learned language."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, size=BLOCK_BYTES):
            yield block.filter(pa.array(~shared.value.classify(block.column("text"))[2]))

    return docs.mapInArrow(keep, docs.schema)


def held_out() -> Column:
    """Marks the quarter of documents that models never learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, by models that learn from three quarters of the labelled ones."""
    docs = documents(spark, sf_dir)
    found = classify_texts(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")
