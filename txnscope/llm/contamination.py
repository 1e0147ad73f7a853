"""Find documents that hold passages of benchmark items.

1. Every 9-word window of every text, and a few windows of each benchmark item, get a
   64-bit SimHash: each bit is voted for by the words' hashes.  Votes are taken in
   threes, and again among the results, for all bits at once.
2. Fingerprints are split into ``RADIUS + 1`` blocks.  Two fingerprints that differ in at
   most ``RADIUS`` bits agree in at least one block, so a join on block values finds
   all of them.
3. The stretch of text aligned with the item is compared with the whole item: Jaccard
   similarity of five-word shingles, weighted so that wording common to many different
   items counts less; a shingle that the item lacks has the item's mean weight.
4. Items of under 9 words are found by the hash of a window of their own length.  A
   changed word would leave them under the threshold, so only whole copies count.
   If many documents have the wording ("The", "in the end"), it is ordinary language
   and no sign of a leak: such passages are reported as common.

Everything runs as Spark SQL expressions.  Equal items are searched for once.  Only the
items' fingerprints are sent to all tasks, and only while there are few of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.tables import documents, read_table, written

WINDOW = 9
ITEM_STEP = 6
RADIUS = 3
SHINGLE = 5
THRESHOLD = 0.8
#: A short item's wording is common in more documents than this, and more than this share of all.
COMMON_DOCUMENTS, COMMON_SHARE = 5, 0.001
#: Up to so many index rows (about 50 bytes each) are broadcast; a larger index is shuffled.
BROADCAST_ROWS = 200_000


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text: runs of letters and digits, in lower case."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _majority(x: Column, y: Column, z: Column) -> Column:
    return x.bitwiseAND(y).bitwiseOR(z.bitwiseAND(x.bitwiseOR(y)))


def _windows(df: DataFrame, step: int, *keep: str) -> DataFrame:
    """A row per window of the array ``words``, the last one included, with its first word ``at`` and its fingerprint."""
    # A document's votes stay arrays until its fingerprints are known: rows of single words would each carry the whole text.
    # explode_outer, because Spark filters the input of explode by evaluating its expression a second time.
    last = F.size("words") - WINDOW
    starts = F.sequence(F.lit(0), last, F.lit(step))
    windows = F.when(last >= 0, starts if step == 1 else F.array_union(starts, F.array(last)))
    triples = F.transform("words", lambda w, i: _majority(w, F.get("words", i + 1), F.get("words", i + 2)))
    df = df.select(*keep, windows.alias("windows"), triples.alias("triples"))
    prints = F.transform("windows", lambda i: F.struct(i.alias("at"), _majority(*(F.get("triples", i + k) for k in (0, 3, 6))).alias("print")))
    return df.select(*keep, prints.alias("prints")).select(*keep, F.explode_outer("prints").alias("p")).select(*keep, "p.at", "p.print")


def _by_block(df: DataFrame) -> DataFrame:
    """A row per block of each fingerprint; ``block`` holds the block's bits in place, and its number."""
    width = 64 // (RADIUS + 1)
    parts = [F.shiftrightunsigned("print", i * width).bitwiseAND(F.lit(2**width - 1)) * (RADIUS + 1) + i for i in range(RADIUS + 1)]
    return df.select("*", F.explode_outer(F.array(*parts)).alias("block"))


def _shingles(words: Column) -> Column:
    """Distinct shingle hashes of an array of word hashes."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE))))


def _indexed_items(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of the windows of items (item, words) by block; and each item's length and weighted shingles."""
    spread = items.select("item", F.explode(_shingles(F.col("words"))).alias("shingle"))
    weights = spread.join(spread.groupBy("shingle").agg(F.count(F.lit(1)).alias("items")), "shingle")
    weights = weights.groupBy("item").agg(F.collect_set(F.struct("shingle", (1 / F.col("items")).alias("weight"))).alias("weights"))
    prints = _by_block(_windows(items, ITEM_STEP, "item")).select("block", "item", F.col("at").alias("item_at"), F.col("print").alias("item_print"))
    return written(prints), items.select("item", F.size("words").alias("length")).join(weights, "item")


def _short_passages(texts: DataFrame, items: DataFrame) -> DataFrame | None:
    """Whole copies of the items of under ``WINDOW`` words, or None if there is no such item."""
    short = items.where(F.size("words") < WINDOW).select("item", F.size("words").alias("length"))
    counts = {r.length: r["count"] for r in short.groupBy("length").count().collect()}
    if not counts:
        return None
    if sum(counts.values()) <= BROADCAST_ROWS:
        short = F.broadcast(short)

    def runs(length: int) -> Column:
        starts = F.when(F.size("words") >= length, F.sequence(F.lit(0), F.size("words") - length)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(F.xxhash64(F.slice("words", i + 1, length)).alias("item"), F.lit(length).alias("length"), i.alias("at")))

    found = texts.select("doc_id", F.concat(*map(runs, sorted(counts))).alias("runs")).select("doc_id", F.explode_outer("runs").alias("r"))
    found = found.select("doc_id", "r.*").join(short, ["item", "length"])
    found = written(found.groupBy("doc_id", "item").agg(F.min("at").alias("first_word")))
    most = max(COMMON_DOCUMENTS, COMMON_SHARE * texts.count())
    spread = found.groupBy("item").agg((F.count(F.lit(1)) > most).alias("common"))
    return found.join(spread, "item").select("doc_id", "item", "first_word", F.lit(1.0).alias("similarity"), "common")


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, first_word, similarity and common of each benchmark item that a document holds.

    docs (doc_id bigint, text string), benchmark (item_id bigint, text string); other columns are
    ignored.  A pair is reported once, at its most similar place, if the similarity is at least
    ``THRESHOLD``.  common marks short items whose wording is ordinary language.  NULL and empty
    texts hold nothing; repeated rows give one result.
    """
    named = benchmark.where("item_id is not null").select("item_id", word_hashes(F.coalesce("text", F.lit(""))).alias("words")).where(F.size("words") > 0)
    named = written(named.select("item_id", F.xxhash64("words").alias("item"), "words").distinct())
    distinct = named.select("item", "words").distinct()
    index, items = _indexed_items(distinct)
    if index.count() <= BROADCAST_ROWS:
        index = F.broadcast(index)
    texts = docs.where("text is not null").select("doc_id", word_hashes(F.col("text")).alias("words"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    first = F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("first_word")
    hits = _by_block(_windows(texts, 1, "doc_id")).join(index, "block").where(near).select("doc_id", "item", first).distinct()
    hits = texts.join(hits, "doc_id").join(items, "item")
    hits = hits.select("doc_id", "item", "weights", "first_word", _shingles(F.slice("words", F.col("first_word") + 1, F.col("length"))).alias("found"))
    shared = F.aggregate("weights", F.lit(0.0), lambda total, s: total + F.when(F.array_contains("found", s["shingle"]), s["weight"]).otherwise(0.0))
    own = F.aggregate("weights", F.lit(0.0), lambda total, s: total + s["weight"])
    strange = F.size(F.array_except("found", F.transform("weights", lambda s: s["shingle"]))) / F.size("weights")
    scored = hits.select("doc_id", "item", "first_word", (shared / (own * (1 + strange))).alias("similarity"), F.lit(False).alias("common")).where(F.col("similarity") >= THRESHOLD)
    short = _short_passages(texts, distinct)
    if short is not None:
        scored = scored.unionByName(short)
    best = scored.join(named.select("item_id", "item"), "item").groupBy("doc_id", "item_id").agg(F.max(F.struct("similarity", -F.col("first_word"))).alias("best"), F.min("common").alias("common"))
    return best.select("doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), "best.similarity", "common")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, where, and how closely."""
    return benchmark_passages(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
