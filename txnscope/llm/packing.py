"""Pack tokenized documents into as few training sequences as possible.

Vector best-fit, largest pieces first.  A sequence has several capacities: its
tokens and, if asked, its number of documents and its attention cost (the sum of
squared piece lengths).  Each piece goes to the open sequence that fits it under
every capacity and has the least weighted norm of what then stays free.

Pieces are dealt at random into groups of about ``GROUP_PIECES``, and each group
is packed on its own, in one task with bounded memory.  A group ends with at most
a few sequences partly filled, out of thousands.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.hashing import blocks
from txnscope.llm.tables import documents, written
from txnscope.llm.tokens import tokenizer

TOKENS = 2048
END_ID = 0
GROUP_PIECES = 8192

_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, tokens: int = TOKENS) -> DataFrame:
    """One row per piece of each document's token ids, which end with ``END_ID``.

    A document longer than ``tokens`` is cut into pieces of that length and a rest.
    ``start`` counts the document's ids before the piece; ``ids_crc32`` is the CRC-32
    of its ids as little-endian unsigned 32-bit numbers.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids, bounds = tokenizer(tokenizer_file).encode(block.column("text"))
            ids = np.insert(ids, bounds[1:], END_ID).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            size = np.diff(bounds)
            count = -(-size // tokens)
            row = np.repeat(np.arange(len(size)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * tokens
            length = np.minimum(tokens, size[row] - start)
            first = bounds[row] + start
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


def best_fit(demands: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The bin of each item; demands has a row per item and a column per capacity.

    Items are placed in descending order of their first demand.  Ties between bins go to
    the oldest one.  An item larger than a capacity gets a bin of its own.
    """
    order = np.argsort(-demands[:, 0], kind="stable")
    demands, weights = demands / capacities, weights.astype(float)
    least = demands.min(axis=0) - 1e-9
    bins = np.empty(len(demands), np.int64)
    free = np.empty((len(capacities), len(demands)))
    name = np.empty(len(demands), np.int64)
    n_open = n_bins = 0
    for count, item in enumerate(order):
        left = free[:, :n_open] - demands[item][:, None]
        norm = np.where((left > -1e-9).all(axis=0), weights @ (left * left), np.inf)
        at = int(norm.argmin()) if n_open else 0
        if n_open and norm[at] < np.inf:
            free[:, at] = left[:, at]
        else:
            at = n_open
            free[:, at], name[at] = 1 - demands[item], n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
        bins[item] = name[at]
        if (free[:, at] < least).any():  # nothing fits any more
            free[:, at : n_open - 1] = free[:, at + 1 : n_open]
            name[at : n_open - 1] = name[at + 1 : n_open]
            n_open -= 1
    return bins


def pack(pieces: DataFrame, tokens: int = TOKENS, documents_each: int | None = None, attention_each: int | None = None) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset``, their place in that sequence.

    pieces has the columns of ``cut_into_pieces``; its rows may repeat.  A sequence holds at
    most ``tokens`` tokens, ``documents_each`` pieces and ``attention_each`` squared tokens
    (None: no such limit).  Offsets run from 0 without a gap.
    """
    capacities = [(tokens, 1.0), (documents_each, 0.25), (attention_each, 0.5)]
    used = [i for i, (size, _) in enumerate(capacities) if size is not None]
    size, weight = (np.array([capacities[i][k] for i in used], float) for k in (0, 1))

    def place(table: pa.Table) -> pa.Table:
        length = table.column("length").to_numpy()
        demands = np.stack([length, np.ones(len(length)), length.astype(float) ** 2], axis=1)[:, used]
        bins = best_fit(demands, size, weight)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        new = np.flatnonzero(np.diff(bins[order], prepend=-1))
        offset = np.empty(len(length), np.int64)
        offset[order] = before - np.repeat(before[new], np.diff(np.append(new, len(length))))
        group = table.column("group").to_numpy()
        return table.drop(["group"]).append_column("sequence_id", pa.array(group * 2**32 + bins)).append_column("offset", pa.array(offset))

    pieces = written(pieces)
    groups = -(-max(pieces.count(), 1) // GROUP_PIECES)
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("group").applyInArrow(place, f"{_PIECES}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Cut docs (doc_id bigint, text string) into pieces and pack them into sequences of 2048 tokens.

    The document count and the attention cost have the limits that a full sequence can just reach, so they
    steer which sequence a piece goes to, but cost none.  NULL and empty texts are packed as their end
    id alone.  Other columns are ignored.
    """
    return pack(cut_into_pieces(docs, tokenizer_file), TOKENS, documents_each=TOKENS, attention_each=TOKENS**2)


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies among the packed training sequences."""
    return pack_documents(documents(spark, sf_dir), default_tokenizer(tokenizer_dir))


def default_tokenizer(tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
