"""Fingerprint documents by spot signatures and compare them.

Natural text is full of common words ("the", "der", "les", "que").  Each one is an
anchor, and the next three content words after it form a chain; the chains' hashes are
the text's signature set.  Menus, tables and other furniture hold few common words and
so leave few traces.  The start of a text counts as an anchor too, and in texts with very
few chains every word does, so each text with a word has a signature of its own.

Which words are common is estimated from all words of all documents, by a sketch of bounded
size.  One-letter and two-letter words are anchors in any case, for languages that are rare.

Two sets are compared by their Jaccard similarity.  It cannot exceed the ratio of the
smaller set's length to the larger one's, so sets of too different lengths are not
intersected at all.  Spark SQL expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.llm.tables import documents

CHAIN = 3
#: Texts with fewer chains than this have every word as an anchor.
FEW_CHAINS = 4
#: Anchors: at most so many words, each at least this share of all words.
ANCHORS, COMMON = 100, 0.001
#: The sketch counts so many words at a time.
TRACKED = 10_000
#: Neighbours in id order are found within blocks of about so many documents.
BLOCK_DOCUMENTS = 512
#: The id range is cut into so many parts with equally many documents, and each part evenly into blocks.
ID_PARTS = 64


def common_words(docs: DataFrame) -> list[str]:
    """The most common words of three letters or more, in alphabetical order."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("word"), (F.spark_partition_id() % 64).alias("part"))
    # The tasks' sketches are merged in groups first, so that no task gets all of them.
    parts = words.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    # Grouped by a constant, because the sketches of no rows at all cannot be combined.
    found = parts.groupBy(F.lit("all")).agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    found = found.select("n", F.expr(f"approx_top_k_estimate(sketch, {ANCHORS})").alias("top")).first()
    return sorted(w["item"] for w in found.top if len(w["item"]) > 2 and w["count"] >= COMMON * found.n) if found else []


def with_signatures(df: DataFrame, anchors: list[str], *texts: str) -> DataFrame:
    """df with ``<text>_set`` for each named column: the sorted distinct chain hashes, as 32-bit numbers.

    Each step is a column of its own, so that Spark works it out once per row and not once per word.
    """
    # Possessive, since a long row of anchors would otherwise overflow the matcher's stack.
    between = f" (?:(?:{'|'.join([r'[^ ]{1,2}', *anchors])}) )++"

    def chains(runs: Column) -> Column:
        """A hash per run: of the first content words from its start on."""

        def chain(run: Column, i: Column) -> Column:
            ahead = F.array_join(F.filter(F.slice(runs, i + 1, CHAIN), lambda r: r != ""), " ")
            return F.when(run != "", F.hash(F.substring_index(ahead, " ", CHAIN)))

        return F.array_distinct(F.filter(F.transform(runs, chain), lambda c: c.isNotNull()))

    words = {t: F.concat(F.lit(" "), F.regexp_replace(F.lower(t), r"[^\p{L}\p{N}]+", " "), F.lit(" ")) for t in texts}
    df = df.select("*", *(w.alias(f"{t}_words") for t, w in words.items()))
    # The words between anchors; the first run follows the start of the text.
    df = df.select("*", *(F.transform(F.split(f"{t}_words", between), lambda run: F.trim(run)).alias(f"{t}_runs") for t in texts))
    df = df.select("*", *(chains(F.col(f"{t}_runs")).alias(f"{t}_chains") for t in texts))
    few = {t: F.when(F.size(f"{t}_chains") < FEW_CHAINS, F.split(f"{t}_words", " ")).otherwise(F.array().cast("array<string>")) for t in texts}
    df = df.select("*", *(f.alias(f"{t}_each") for t, f in few.items()))
    found = (F.array_sort(F.array_union(f"{t}_chains", chains(F.col(f"{t}_each")))).alias(f"{t}_set") for t in texts)
    return df.select("*", *found).drop(*(f"{t}_{step}" for t in texts for step in ("words", "runs", "chains", "each")))


def likeness(one: Column, two: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths rule out ``least``.  Two empty sets are equal."""
    small, large = F.least(F.size(one), F.size(two)), F.greatest(F.size(one), F.size(two))
    common = F.size(F.array_intersect(one, two))
    return F.when(large == 0, 1.0).when((small == 0) | (small < large * least), 0.0).otherwise(common / (small + large - common))


def fingerprint(found: Column) -> Column:
    """A signature set as text: its numbers in hexadecimal, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.hex(s.cast("bigint").bitwiseAND(F.lit(0xFFFFFFFF)))), ",")


def _id_blocks(docs: DataFrame) -> Column:
    """A sortable block for each doc_id, with about ``BLOCK_DOCUMENTS`` documents whether ids are dense, sparse or clustered."""
    shares = [i / ID_PARTS for i in range(ID_PARTS + 1)]
    n, edges = docs.agg(F.count("doc_id"), F.percentile_approx("doc_id", shares)).first()
    edges = sorted(set(edges or [0]))
    blocks = max(1, n // BLOCK_DOCUMENTS // ID_PARTS)
    widths = [max(1, (b - a) // blocks) for a, b in zip(edges, edges[1:], strict=False)]
    starts = F.array(*(F.lit(e).cast("bigint") for e in edges))
    part = F.greatest(F.size(F.filter(starts, lambda e: e <= F.col("doc_id"))), F.lit(1)) - 1
    width = F.get(F.array(*(F.lit(w).cast("bigint") for w in [*widths, BLOCK_DOCUMENTS])), part)
    number = F.floor((F.col("doc_id").cast("decimal(20,0)") - F.get(starts, part)) / width).cast("decimal(20,0)")
    return F.when(F.col("doc_id").isNull(), F.struct(F.lit(-1).alias("part"), F.lit(0).cast("decimal(20,0)").alias("number"))).otherwise(F.struct(part.alias("part"), number.alias("number")))


def with_next_text(docs: DataFrame) -> DataFrame:
    """doc_id and text, with ``next_text`` of the next row in descending doc_id; the last row's next is the first.

    Rows with one doc_id follow each other by text; rows without a doc_id come after all others.
    A block's rows are sorted in one task; its last row gets the top row of the next block.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), _id_blocks(docs).alias("block"))
    inside = Window.partitionBy("block").orderBy(F.desc_nulls_last("doc_id"), "text")
    ordered = docs.select("*", F.lead("text").over(inside).alias("after"))
    tops = docs.select("*", F.row_number().over(inside).alias("place")).where("place = 1")
    # Only the blocks' numbers, one for some hundred documents, are put in order in one task.
    blocks = Window.orderBy(F.desc("block"))
    everything = blocks.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    follows = docs.select("block").distinct().select("block", F.coalesce(F.lead("block").over(blocks), F.first("block").over(everything)).alias("next_block"))
    entry = tops.select(F.col("block").alias("next_block"), F.col("text").alias("entry")).join(follows, "next_block").drop("next_block")
    return ordered.join(entry, "block").select("doc_id", "text", F.coalesce("after", "entry").alias("next_text"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How fingerprints react to an edit, for every row of docs (doc_id bigint, text string; others ignored).

    The edited text has its second half replaced by the start of the next document.  NULL texts count as empty.
    """
    pairs = with_next_text(docs).withColumn("n_chars", F.length("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    pairs = pairs.withColumn("edited", edited)
    prints = with_signatures(pairs, common_words(docs), "text", "edited", "next_text")
    return prints.select(
        "doc_id", F.col("n_chars").cast("bigint").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprint(F.col("text_set")).alias("fingerprint"), fingerprint(F.col("edited_set")).alias("edited_fingerprint"),
        likeness(F.col("text_set"), F.col("edited_set")).alias("near_edited"), likeness(F.col("text_set"), F.col("next_text_set")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of each document, and its likeness to an edited copy and to the next document."""
    return edited_fingerprints(documents(spark, sf_dir))
