"""Count the tokens of whole texts, as a tokenizer's own library would.

The splitting rule runs as a compiled finite-state transducer whose chunks are
composed in a parallel prefix scan (``splitting``); the transitions that end a
piece emit that piece's number of tokens (``tokens``).  One pass over the texts,
without a shuffle.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.hashing import blocks
from txnscope.llm.tables import documents
from txnscope.llm.tokens import tokenizer

LIMIT = 1024


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of docs (doc_id bigint, text string); other columns are ignored.

    Counts exclude begin and end marks; special tokens spelled out in a text count
    as one token, as the library has it.  NULL and empty texts have 0 tokens, and
    repeated rows each keep their count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            counts = tokenizer(tokenizer_file).counts(block.column("text"))
            yield pa.RecordBatch.from_arrays([*block.columns[:2], pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), "text")
    return sized.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counted = count_tokens(documents(spark, sf_dir), os.path.join(folder, "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LIMIT)
