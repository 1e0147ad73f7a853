"""Turn raw documents into packed training sequences.

``STAGES`` run in order; each takes (spark, docs, sf_dir), and its result, written as
Parquet and read again, is the next one's docs.  All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.llm import contamination, languages, near_duplicates, packing, personal_data
from txnscope.llm.tables import documents, read_table, stored


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters or in none of the labelled languages."""
    return languages.in_known_languages(docs, languages.learn_languages(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (shingles of five words, similarity 0.8)."""
    return near_duplicates.without_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, unless its few words are ordinary language."""
    found = contamination.benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).where("not common")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts' tokens into sequences of 2048."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("languages", known_languages),
    ("near_duplicates", one_of_each),
    ("benchmarks", without_benchmarks),
    ("personal_data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; the place of each kept document's pieces in the packed sequences."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
