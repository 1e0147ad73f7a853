"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Each text becomes a set of hashed word shingles and a HyperMinHash sketch: per
   register, the least hash under the register's own order, stored as its number
   of leading zeros and a few mantissa bits.
2. Texts with equal sets form a class; one document stands for all its copies.
3. Bands of registers are hashed into buckets.  In the first round every member of
   a bucket is compared with the bucket's most typical document only, the one with
   the most company over all its buckets.  In a large group of near copies that is
   the text they derive from, which joins them without pairing them.
   In the second round, texts whose buckets still hold several groups are compared where
   they share one of their rarest shingles.  That misses no pair above the threshold, so no link
   that the bands propose stays unchecked.  Texts that merely share a template differ in
   their rarest shingles, so they are not paired, however many there are.
4. A compared pair is dropped if its estimated similarity, corrected for chance
   collisions of the short registers, is far below the threshold.  All others are
   confirmed on their full shingle sets.

Two documents at the threshold share no bucket with a chance of 3 in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.llm.hashing import blocks, mix, sequence_hashes, split_words
from txnscope.llm.tables import documents, stored, written
from txnscope.operators.graph import component_labels
from txnscope.session import shuffles_dropped

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Estimates err by at most this much (five standard deviations at a similarity of 0.8).
MARGIN = 0.16

_ORDERS = np.random.default_rng(17).integers(0, 2**63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in turn, sorted within a text, and each text's bounds.

    A-Z count as a-z.  A text with fewer words than a shingle has its whole sequence as one.
    """
    words = split_words(texts)
    per_text = np.diff(words.first)
    hashes = words.hashes(lower=True)
    row = np.repeat(np.arange(len(per_text)), per_text)
    lengths = sequence_hashes(hashes, list(range(1, words_each + 1)))
    full = lengths[words_each]
    inside = np.flatnonzero(row[: len(full)] == row[words_each - 1 :][: len(full)])
    found, owner = [full[inside]], [row[inside]]
    for n in range(1, words_each):
        short = np.flatnonzero(per_text == n)
        found.append(mix(lengths[n][words.first[short]] + np.uint64(n)))
        owner.append(short)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(per_text) + 1))


def sketches(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of registers for each non-empty set: leading zeros of the least hash, then its next bits."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    registers = np.empty((len(starts), REGISTERS), np.uint16)
    for j, factor in enumerate(_ORDERS):
        least = np.minimum.reduceat(found * factor, starts) | np.uint64(1)
        # The position of the highest bit; float rounding can only carry into the next power of two.
        top = np.frexp(least.astype(np.float64))[1] - 1
        top -= (least >> np.minimum(top, 63).astype(np.uint64)) == 0
        bits = (least << (63 - top).astype(np.uint64) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
        registers[:, j] = (63 - top) << MANTISSA_BITS | bits.astype(np.int64)
    return registers


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from rows of registers, less the share of registers that agree by chance."""
    zeros = np.arange(64)[:, None]

    def chance(size: np.ndarray) -> np.ndarray:
        return (1 - 0.5 ** (zeros + 1)) ** size - (1 - 0.5**zeros) ** size

    collide = (chance(size_a) * chance(size_b)).sum(axis=0) / 2**MANTISSA_BITS
    return ((a == b).mean(axis=1) - collide) / (1 - collide)


def _sketch_rows(words_each: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, bounds = shingle_sets(block.column("text"), words_each)
            size = np.diff(bounds)
            filled = np.flatnonzero(size)
            registers = sketches(found, bounds)
            starts = bounds[:-1][filled]
            digest = [np.add.reduceat(h, starts) if len(starts) else h[:0] for h in (found, mix(found))]
            yield pa.RecordBatch.from_arrays(
                [*(block.column(c).take(pa.array(filled)) for c in ("doc_id", "text_key")), pa.array(size[filled]), *(pa.array(d.view(np.int64)) for d in digest),
                 pa.array([r.tobytes() for r in registers], pa.binary())],
                ["doc_id", "text_key", "size", "set_a", "set_b", "registers"],
            )

    return sketch


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per band of each sketch; the bucket is a hash of the band's number and registers."""
    for batch in batches:
        if not batch.num_rows:
            continue
        registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS)
        bucket = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(registers), 1))
        for row in range(ROWS):
            bucket = mix(bucket * np.uint64(0x9E3779B97F4A7C15) + registers[:, :, row])
        owner = pa.array(np.repeat(np.arange(len(registers)), BANDS))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket.reshape(-1).view(np.int64)), batch.column("id").take(owner), batch.column("size").take(owner)],
            ["bucket", "id", "size"],
        )


def _promising(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("registers_a", "registers_b"))
            likely = estimated_similarity(a, b, *(batch.column(c).to_numpy() for c in ("size_a", "size_b"))) >= threshold - MARGIN
            yield batch.select(["a", "b"]).filter(pa.array(likely))

    return keep


def _confirmed(words_each: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(blocks(iter([batch]), "text_a"), "text_b"):
                (a, at_a), (b, at_b) = (shingle_sets(block.column(c), words_each) for c in ("text_a", "text_b"))
                linked = np.zeros(block.num_rows, bool)
                for i in range(block.num_rows):
                    one, two = a[at_a[i] : at_a[i + 1]], b[at_b[i] : at_b[i + 1]]
                    common = len(np.intersect1d(one, two, assume_unique=True))
                    linked[i] = 100 * common >= percent * (len(one) + len(two) - common)
                yield block.select(["a", "b"]).filter(pa.array(linked))

    return confirm


def _shingles(words_each: int):
    """One row per distinct shingle of each text."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found, bounds = shingle_sets(block.column("text"), words_each)
            owner = pa.array(np.repeat(np.arange(block.num_rows), np.diff(bounds)))
            columns = ["id", "size", "group"]
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *(block.column(c).take(owner) for c in columns)], ["shingle", *columns])

    return find


def _across_groups(members: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Pairs (a, b) of members (id, size, group, text) in different groups that may be similar enough.

    A text's shingles are numbered from the most common on.  Two texts have at most k shingles in
    common if their rarest common one has number k in one of them, so only high numbers can join a
    similar pair: above ``percent`` of the larger text's size, and higher still in the smaller text.
    """
    shingles = written(members.mapInArrow(_shingles(words_each), "shingle bigint, id bigint, size bigint, group bigint"))
    common = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high"))
    common = common.where("n > 1").select("shingle", "n", (F.col("low") < F.col("high")).alias("mixed")).hint("rebalance")
    number = F.row_number().over(Window.partitionBy("id").orderBy(F.col("n").desc(), "shingle"))
    numbered = shingles.join(common, "shingle").withColumn("number", number).where(F.col("mixed") & (F.col("number") * 100 >= F.col("size") * percent))
    numbered = written(numbered.select("shingle", "id", "size", "group", "number"))
    # The largest group of a shingle is compared with the others, not with itself.
    largest = numbered.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(F.max(F.struct("n", "group")).alias("top"))
    numbered = written(numbered.join(largest.select("shingle", F.col("top.group").alias("largest")), "shingle"))
    smaller = numbered.where(F.col("number") * (100 + percent) >= F.col("size") * 2 * percent)
    a, b = F.struct("a.size", "a.id"), F.struct("b.size", "b.id")
    possible = (
        (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.group") != F.col("b.group")) & (a < b)
        & (F.least("a.number", "b.number") * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent)
        & (F.col("a.size") * 100 >= F.col("b.size") * percent)
    )
    outside = "group <> largest"
    pairs = smaller.where(outside).alias("a").join(numbered.alias("b"), possible).select("a.id", "b.id")
    pairs = pairs.unionAll(smaller.where("group = largest").alias("a").join(numbered.where(outside).alias("b"), possible).select("a.id", "b.id"))
    return pairs.toDF("a", "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, text_key, n_shingles, component_id and kept of every row of docs (doc_id bigint, text string).

    Texts are linked when their distinct ``words_each``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent.  component_id is the smallest doc_id that
    links lead to, itself included; kept marks exactly one row of each group, which bears it.
    Texts without words (NULL, empty, blank) have no shingles and no links.  Rows that repeat a
    doc_id with another text are grouped by their text alone, and text_key, the text's hash,
    tells them apart; rows without a doc_id are not linked, have no component_id and are kept.
    Other columns are ignored.
    """
    text_key = F.xxhash64("text").alias("text_key")
    named = docs.where("doc_id is not null").select("doc_id", text_key, "text")
    sets = named.mapInArrow(_sketch_rows(words_each), "doc_id bigint, text_key bigint, size bigint, set_a bigint, set_b bigint, registers binary")
    # Rows are numbered as they are written, so that rows with equal ids stay apart.
    sets = written(sets.withColumn("id", F.monotonically_increasing_id()))
    equal = ["set_a", "set_b", "size"]
    classes = written(sets.groupBy(*equal).agg(F.min(F.struct("doc_id", "text_key", "id")).alias("head")))
    heads = sets.join(classes.select("head.id"), "id", "left_semi")
    heads = written(heads.select("id", "doc_id", "text_key", "size", "registers"))

    banded = heads.mapInArrow(_bands, "bucket bigint, id bigint, size bigint")
    crowded = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("company")).where("company > 1")
    members = written(banded.join(crowded.hint("rebalance"), "bucket"))
    typical = members.groupBy("id").agg(F.sum("company").alias("company"))
    centres = members.select("bucket", "id").join(typical, "id").groupBy("bucket").agg(F.max(F.struct("company", -F.col("id"))).alias("top"))
    centres = centres.select("bucket", (-F.col("top.col2")).alias("centre")).hint("rebalance")
    wanted = heads.select("id", "doc_id", "text_key").join(typical.select("id"), "id", "left_semi")
    texts = named.join(wanted, ["doc_id", "text_key"]).select("id", "text")
    with shuffles_dropped(docs.sparkSession):
        repeats = sets.groupBy("doc_id", "text_key").count().where("count > 1").limit(1).count()
    if repeats:
        texts = texts.dropDuplicates(["id"])
    texts = stored(texts, "near-duplicates")

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that the full shingle sets confirm."""
        for side in ("a", "b"):
            pairs = pairs.join(heads.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("registers").alias(f"registers_{side}")), side)
        pairs = pairs.where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        pairs = written(pairs.mapInArrow(_promising(percent / 100), "a bigint, b bigint"))
        for side in ("a", "b"):
            pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return written(pairs.mapInArrow(_confirmed(words_each, percent), "a bigint, b bigint").distinct())

    stars = members.join(centres, "bucket").where("centre <> id")
    first_links = links(stars.select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b")).distinct())
    groups = written(component_labels(first_links))
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", "size", F.coalesce("component", "id").alias("group"))
    mixed = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("bucket")
    unsettled = written(placed.join(mixed.hint("rebalance"), "bucket").select("id", "size", "group").distinct())
    second_links = links(_across_groups(unsettled.join(texts, "id"), words_each, percent))

    labels = written(component_labels(first_links.unionByName(second_links)).withColumnRenamed("node", "id"))
    keepers = labels.join(classes.select("head.id", "head"), "id").groupBy("component").agg(F.min("head").alias("keeper"))
    labels = labels.join(keepers.hint("rebalance"), "component").select("id", "keeper")
    classes = classes.select(*equal, "head", "head.id").join(labels, "id", "left").select(*equal, F.coalesce("keeper", "head").alias("keeper"))
    per_row = sets.drop("registers").join(classes.hint("rebalance"), equal)
    linked = per_row.select("doc_id", "text_key", F.col("size").alias("n_shingles"), F.col("keeper.doc_id").alias("component_id"), (F.col("id") == F.col("keeper.id")).alias("kept"))
    blank = docs.where("doc_id is null or text is null or not text rlike '[^ \\t-\\r]'").select(
        "doc_id", text_key, F.lit(0).cast("bigint").alias("n_shingles"), F.col("doc_id").alias("component_id"), F.lit(True).alias("kept")
    )
    return linked.unionByName(blank)


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs, all columns unchanged, with one row of each group of near duplicates (shingles of five words, similarity 0.8)."""
    key = ["doc_id", "text_key"]
    groups = near_duplicate_groups(docs).where("doc_id is not null").groupBy(*key)
    copies = written(groups.agg(F.min("kept").alias("all_kept"), F.max("kept").alias("one_kept")).where("not all_kept"))
    # The columns of docs stay in a struct, since one may have the name of a key.
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    # Of a kept row that repeats, one copy comes back.
    repeated = keyed.join(copies.where("one_kept"), key, "left_semi").dropDuplicates(key)
    return keyed.join(copies, key, "left_anti").unionByName(repeated).select("row.*")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of four words, and which one to keep."""
    groups = near_duplicate_groups(documents(spark, sf_dir), words_each=4).drop("text_key")
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
