"""Remove long word sequences that occur more than once in a corpus.

Seed and extend.  Each window of ``min_words`` words is filed under its anchor,
the least hash among its ``ANCHOR_WORDS``-word sequences (winnowing): equal
windows have equal anchors, and neighbouring windows share one, so a document
needs one row for about every twelve words.  Anchors that occur once are dropped.
Around the others the match is extended both ways:

- when all occurrences of an anchor stand in the same surroundings, the whole
  stretch repeats and is taken as it is;
- where surroundings differ, the windows around the anchor are compared one by
  one, which settles exactly where each repeat begins and ends.

Overlapping windows then merge into maximal repeats.  Counts are aggregated
before they are shuffled, and joins bring one row per anchor or window to the
occurrences, so a passage that a third of all documents share costs no more than
any other text; occurrences are never paired with each other.  The repeated anchors
and windows are rebalanced before their joins: adaptive execution splits a hot key's
occurrences over many tasks only where neither side comes straight from an aggregate.

Sequences are compared by 64-bit hashes under equal 64-bit anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.hashing import blocks, mix, sequence_hashes, sliding_min, split_words
from txnscope.llm.tables import documents, row_key, written

MIN_WORDS = 35
ANCHOR_WORDS = 12

_STRETCHES = "anchor bigint, around int, id_key bigint, text_key int, first int, windows int"
_WINDOWS = "window bigint, id_key bigint, text_key int, first int"


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _windows(texts: pa.Array, min_words: int, anchor_words: int) -> tuple[np.ndarray, ...]:
    """Of every window: its text's row, first word there, hash and anchor."""
    words = split_words(texts)
    per_text = np.diff(words.first)
    row = np.repeat(np.arange(len(per_text)), per_text)
    hashes = sequence_hashes(words.hashes(), [anchor_words, min_words])
    anchors = sliding_min(hashes[anchor_words], min_words - anchor_words + 1)
    n = max(0, len(row) - min_words + 1)
    at = np.flatnonzero(row[:n] == row[min_words - 1 :][:n])
    return row[at], at - words.first[row[at]], hashes[min_words][at], anchors[at]


def _stretches(min_words: int, anchor_words: int):
    """One row per stretch of neighbouring windows with one anchor."""
    longest = min_words - anchor_words + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            row, first, window, anchor = _windows(block.column("text"), min_words, anchor_words)
            if not len(row):
                continue
            new = np.ones(len(row), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
            begins = np.flatnonzero(new)
            # Text with a short period can repeat one anchor for long; such stretches are cut into bounded ones.
            offset = np.arange(len(row)) - np.repeat(begins, np.diff(np.append(begins, len(row))))
            begins = np.flatnonzero(offset % longest == 0)
            ends = np.append(begins[1:], len(row))
            around = mix(window[begins] * np.uint64(3) + window[ends - 1] + (ends - begins).astype(np.uint64))
            # A stretch that repeats a window within itself counts twice, with two surroundings.
            again = np.zeros(len(row), bool)
            for period in range(1, longest):
                again[:-period] |= window[:-period] == window[period:]
            twice = np.flatnonzero(np.logical_or.reduceat(again, begins))
            pick = np.concatenate([np.arange(len(begins)), twice])
            around = np.concatenate([around, ~around[twice]])
            begins, ends = begins[pick], ends[pick]
            owner = pa.array(row[begins])
            yield pa.RecordBatch.from_arrays(
                [_signed(anchor[begins]), pa.array((around >> np.uint64(32)).astype(np.uint32).view(np.int32)), block.column("id_key").take(owner),
                 block.column("text_key").take(owner), pa.array(first[begins].astype(np.int32)),
                 pa.array((ends - begins).astype(np.int32))],
                ["anchor", "around", "id_key", "text_key", "first", "windows"],
            )

    return find


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the value of every entry of a list column."""
    lists = lists.cast(pa.large_list(pa.int64()))
    return pa.compute.list_parent_indices(lists).to_numpy(), pa.compute.list_flatten(lists).to_numpy()


def _unsettled_windows(min_words: int, anchor_words: int):
    """The windows of the stretches named in ``open``, as first * 64 + windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(iter([batch.filter(batch.column("open").is_valid())])):
                row, first, window, _ = _windows(block.column("text"), min_words, anchor_words)
                owner, span = _flat(block.column("open"))
                counts = np.bincount(row, minlength=block.num_rows)
                base = np.concatenate([[0], np.cumsum(counts)])[owner] + span // 64
                wanted = np.zeros(len(row) + 1, np.int64)
                np.add.at(wanted, base, 1)
                np.add.at(wanted, base + span % 64, -1)
                at = np.flatnonzero(np.cumsum(wanted)[:-1] > 0)
                owner = pa.array(row[at])
                yield pa.RecordBatch.from_arrays(
                    [_signed(window[at]), block.column("id_key").take(owner), block.column("text_key").take(owner),
                     pa.array(first[at].astype(np.int32))],
                    ["window", "id_key", "text_key", "first"],
                )

    return find


def _without_repeats(min_words: int):
    """Drop every word covered by a repeated window; ``repeats`` holds first * 64 + windows."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(iter([batch])):
                counts, removed, kept = [], [], []
                for text, spans in zip(block.column("text"), block.column("repeats"), strict=True):
                    words = (text.as_py() or "").encode().split()
                    gone = 0
                    if spans.is_valid and len(spans):
                        spans = np.asarray(spans.values)
                        edge = np.zeros(len(words) + 1, np.int64)
                        np.add.at(edge, spans // 64, 1)
                        np.add.at(edge, spans // 64 + spans % 64 + min_words - 1, -1)
                        keep = np.cumsum(edge)[:-1] == 0
                        gone = len(words) - int(keep.sum())
                        left = [words[i] for i in np.flatnonzero(keep)]
                    counts.append(len(words))
                    removed.append(gone)
                    kept.append(b" ".join(left if gone else words).decode())
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return cut


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row of docs (doc_id bigint, text string).

    A word goes when it lies in a sequence of ``min_words`` words that also starts
    elsewhere, in the same text or another one; all occurrences go, and windows are
    judged on the input.  Words are split at ASCII white space and the kept ones are
    joined by one space.  NULL and empty texts have no words.  Rows equal in doc_id
    and text count as two documents, so each loses what it repeats of the other.
    Other columns are ignored.
    """
    if not 0 < anchor_words <= min_words or min_words - anchor_words > 62:
        raise ValueError("anchor_words must be at most min_words and at least min_words - 62")
    keyed = docs.select("doc_id", "text", *row_key())
    stretches = keyed.select("text", "id_key", "text_key").mapInArrow(_stretches(min_words, anchor_words), _STRETCHES)
    shared = (
        stretches.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("around") < F.max("around")).alias("differ"))
        .where("n > 1")
        .select("anchor", "differ")
        .hint("rebalance")
    )
    span = (F.col("first").cast("bigint") * 64 + F.col("windows")).alias("span")
    found = written(
        stretches.join(shared, "anchor")
        .select("id_key", "text_key", "differ", span)
        .groupBy("id_key", "text_key")
        .agg(
            F.collect_set(F.when(~F.col("differ"), F.col("span"))).alias("whole"),
            F.collect_set(F.when(F.col("differ"), F.col("span"))).alias("open"),
        )
    )
    key = ["id_key", "text_key"]
    # Both joins with the texts read the same columns, so the texts are shuffled once.
    windows = keyed.join(found.select(*key, F.when(F.size("open") > 0, F.col("open")).alias("open")), key, "left")
    windows = windows.select("doc_id", "text", *key, "open").mapInArrow(_unsettled_windows(min_words, anchor_words), _WINDOWS)
    repeated = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window").hint("rebalance")
    settled = (
        windows.join(repeated, "window")
        .groupBy(*key)
        .agg(F.collect_set(F.col("first").cast("bigint") * 64 + 1).alias("settled"))
    )
    empty = F.array().cast("array<bigint>")
    repeats = F.concat(F.coalesce("whole", empty), F.coalesce("settled", empty)).alias("repeats")
    spans = found.select(*key, "whole").join(settled, key, "full").select(*key, repeats)
    return (
        keyed.join(spans, key, "left")
        .select("doc_id", "text", "repeats")
        .mapInArrow(_without_repeats(min_words), "doc_id bigint, n_words bigint, n_removed bigint, kept_text string")
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words long repeats take away and the digest of what stays."""
    cut = remove_repeats(documents(spark, sf_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
