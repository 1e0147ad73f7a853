"""Find the best documents for each of many queries without scoring every document.

A document's score is a sum over the query's terms: the rarer the term and the more often it
occurs for the document's length, the more it adds.  All arithmetic is in whole numbers, so
scores are the same on every machine.

1. One pass over the texts keeps each document's length and its query terms with their counts,
   as a table.  From it come the numbers that weigh terms.
2. The table is searched in shards of some thousand documents.  There each term has a posting
   list of the documents that hold it, cut into blocks of documents with similar terms: each
   document goes to the nearest of a few members of the list.
3. A block's summary has, for each term, the highest amount that any of its documents gets from
   it.  A query's sum over the summary bounds the score of every document in the block, so a
   block is skipped exactly when this bound is under the query's current last place.
4. Terms are visited by falling weight.  A query is done once its remaining terms cannot lift
   a document that held none of the others into its ranking.

A task takes its queries' rankings along from shard to shard, so later shards skip more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.llm.hashing import blocks, split_words
from txnscope.llm.tables import documents, read_table, stored

PLACES = 20
#: Queries are answered in rounds with so many different terms at most, or one query with more.
ROUND_TERMS = 32_768
#: A shard has at most so many documents, and about so many postings.
SHARD_DOCUMENTS, SHARD_POSTINGS = 16_384, 2_000_000
BLOCK = 64
SKETCH = 16
NO_ID = 2**63 - 1
_GAP = np.ones(256, bool)
_GAP[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a block of texts, and where each text's terms begin and end among them.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
    """
    words = split_words(texts, _GAP)
    return words.hashes(lower=True), words.first


@dataclass
class Queries:
    """A round of queries: their different terms, and for query q the terms term[first[q]:first[q + 1]] with their counts."""

    ids: list[int | None]
    terms: np.ndarray
    first: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, ids: list[int | None], hashes: list[np.ndarray]) -> Queries:
        terms = np.unique(np.concatenate(hashes))
        counted = [np.unique(h, return_counts=True) for h in hashes]
        first = np.cumsum([0, *(len(own) for own, _ in counted)])
        return cls(ids, terms, first, np.searchsorted(terms, np.concatenate([own for own, _ in counted])), np.concatenate([n for _, n in counted]))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash among the round's terms, or -1."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)


def query_rounds(items: DataFrame, key: str, text: str, most: int = ROUND_TERMS) -> Iterator[Queries]:
    """The distinct rows of items in rounds of bounded size; those without a term have no place in one."""
    ids: list[int | None] = []
    hashes: list[np.ndarray] = []
    size = 0
    for row in items.select(key, text).distinct().orderBy(key, text).toLocalIterator():
        own, _ = text_terms(pa.array([row[1]], pa.string()))
        if not len(own):
            continue
        if hashes and size + len(own) > most:
            yield Queries.of(ids, hashes)
            ids, hashes, size = [], [], 0
        ids.append(row[0])
        hashes.append(own)
        size += len(own)
    if hashes:
        yield Queries.of(ids, hashes)


def _postings(queries: Queries):
    """doc_id, length in terms, and the round's terms with their counts, of every text with a term."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            hashes, first = text_terms(block.column("text"))
            length = np.diff(first)
            term = queries.find(hashes)
            owner = np.repeat(np.arange(len(length)), length)
            pairs = (owner * len(queries.terms) + term)[term >= 0]
            pairs.sort()
            new = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])) if len(pairs) else np.empty(0, np.int64)
            owner, term = np.divmod(pairs[new], len(queries.terms))
            bounds = pa.array(np.searchsorted(owner, np.arange(len(length) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x, pa.int32())) for x in (term, np.diff(np.append(new, len(pairs))))]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(length), *lists], ["doc_id", "length", "terms", "counts"]).filter(pa.array(length > 0))

    return find


def _ragged(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places first[i], first[i] + 1, ... of all i one after another, size[i] of each."""
    return np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)


class Shard:
    """Some documents with what each of the round's terms adds to their scores, by document and by term."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, term: np.ndarray, amount: np.ndarray, n_terms: int):
        self.ids, self.first, self.term, self.amount = ids, first, term, amount
        owner = np.repeat(np.arange(len(ids)), np.diff(first))
        order = np.argsort(term, kind="stable")
        self.members = owner[order]
        self.lists = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.most = np.zeros(n_terms, np.int64)
        np.maximum.at(self.most, term, amount)
        # A short dense vector for each document: similar documents point the same way.
        sketch = np.bincount(owner * SKETCH + term % SKETCH, amount * np.where(term // SKETCH % 2, 1.0, -1.0), minlength=len(ids) * SKETCH)
        sketch = sketch.reshape(-1, SKETCH)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1e-9)

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """The documents with a term, the block of each, and a summary of each block (None if there is one block only)."""
        rows = self.members[self.lists[term] : self.lists[term + 1]]
        count = -(-len(rows) // BLOCK)
        if count == 1:
            return rows, np.zeros(len(rows), np.int64), None
        centres = self.sketch[rows[:: len(rows) // count][:count]]
        block = (self.sketch[rows] @ centres.T).argmax(axis=1)
        size = self.first[rows + 1] - self.first[rows]
        entries = _ragged(self.first[rows], size)
        summary = np.zeros((count, len(self.most)), np.int64)
        np.maximum.at(summary.reshape(-1), np.repeat(block, size) * len(self.most) + self.term[entries], self.amount[entries])
        return rows, block, summary

    def scores(self, rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Scores of documents that each hold a term of the round; weights has the query's count of every term."""
        size = self.first[rows + 1] - self.first[rows]
        entries = _ragged(self.first[rows], size)
        return np.add.reduceat(weights[self.term[entries]] * self.amount[entries], np.cumsum(size) - size)


class Rankings:
    """The best documents so far of each query, as columns score, doc_id and number of the row, best first."""

    def __init__(self, queries: Queries, places: int):
        self.queries, self.places = queries, places
        self.best = [np.empty((3, 0), np.int64)] * len(queries.ids)
        self.least = np.ones(len(queries.ids), np.int64)
        order = np.argsort(queries.term, kind="stable")
        self.asking = np.repeat(np.arange(len(queries.ids)), np.diff(queries.first))[order]
        self.times = queries.times[order]
        self.lists = np.searchsorted(queries.term[order], np.arange(len(queries.terms) + 1))
        self.scored = 0

    def add(self, query: int, found: np.ndarray) -> None:
        found = np.concatenate([self.best[query], found[:, found[0] >= self.least[query]]], axis=1)
        found = found[:, np.lexsort((found[2], found[1], -found[0]))]
        found = found[:, np.append(True, found[2, 1:] != found[2, :-1])] if found.shape[1] else found
        self.best[query] = found[:, : self.places]
        if found.shape[1] >= self.places:
            self.least[query] = found[0, self.places - 1]

    def search(self, shard: Shard, number: int) -> None:
        """Bring the rankings up to date with a shard, whose rows are numbered from ``number`` on."""
        queries = self.queries
        left = np.add.reduceat(queries.times * shard.most[queries.term], queries.first[:-1])
        weights = np.zeros(len(queries.terms), np.int64)
        for term in np.argsort(-shard.most, kind="stable"):
            if not shard.most[term]:
                break
            span = slice(self.lists[term], self.lists[term + 1])
            asking = self.asking[span]
            open_ = asking[left[asking] >= self.least[asking]]
            left[asking] -= self.times[span] * shard.most[term]
            if not len(open_):
                continue
            rows, block, summary = shard.blocks_of(term)
            for query in open_:
                own = slice(queries.first[query], queries.first[query + 1])
                terms, times = queries.term[own], queries.times[own]
                chosen = rows
                if summary is not None:
                    chosen = rows[(summary[:, terms] @ times >= self.least[query])[block]]
                if len(chosen):
                    self.scored += len(chosen)
                    weights[terms] = times
                    self.add(query, np.stack([shard.scores(chosen, weights), shard.ids[chosen], chosen + number]))
                    weights[terms] = 0


def _shards(batches: Iterator[pa.RecordBatch], weight: np.ndarray, documents: int, length: int) -> Iterator[Shard]:
    """Postings gathered into shards, with the amount that each adds to a score."""
    held: list[pa.RecordBatch] = []
    rows = postings = 0

    def shard() -> Shard:
        table = pa.Table.from_batches(held).combine_chunks()
        terms, counts = (pa.compute.list_flatten(table.column(c)).to_numpy().astype(np.int64) for c in ("terms", "counts"))
        first = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(table.column("terms")).to_numpy())])
        norm = 75 + 25 * table.column("length").to_numpy() * documents // length
        amount = weight[terms] * (1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(norm, np.diff(first))))
        return Shard(table.column("doc_id").fill_null(NO_ID).to_numpy(), first, terms, amount, len(weight))

    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            held.append(part)
            rows, postings = rows + part.num_rows, postings + len(part.column("terms").flatten())
            if rows + 1024 > SHARD_DOCUMENTS or postings > SHARD_POSTINGS:
                yield shard()
                held, rows, postings = [], 0, 0
    if held:
        yield shard()


def _answers(docs: DataFrame, queries: Queries, places: int) -> DataFrame:
    """item_id, query, part, doc_id and score of each task's best documents."""
    postings = docs.select("doc_id", "text").mapInArrow(_postings(queries), "doc_id bigint, length bigint, terms array<int>, counts array<int>")
    postings = stored(postings, "postings")
    n, length = postings.agg(F.count(F.lit(1)), F.sum("length")).first()
    held = np.zeros(len(queries.terms), np.int64)
    for term, count in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in held], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rankings, number = Rankings(queries, places), 0
        for shard in _shards(batches, weight, n, length):
            rankings.search(shard, number)
            number += len(shard.ids)
        query = np.repeat(np.arange(len(queries.ids)), [b.shape[1] for b in rankings.best])
        score, doc_id, _ = np.concatenate(rankings.best, axis=1)
        part = pa.array(np.full(len(query), TaskContext.get().partitionId() % 256), pa.int32())
        ids = pa.array(queries.ids, pa.int64()).take(pa.array(query))
        yield pa.RecordBatch.from_arrays([ids, pa.array(query, pa.int32()), part, pa.array(doc_id, mask=doc_id == NO_ID), pa.array(score)], ["item_id", "query", "part", "doc_id", "score"])

    return postings.mapInArrow(search, "item_id bigint, query int, part int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, places: int = PLACES, round_terms: int = ROUND_TERMS) -> DataFrame:
    """item_id, rank, doc_id and score of the ``places`` best documents for each item.

    docs (doc_id bigint, text string), items (item_id bigint, text string); other columns are ignored.
    Only scores above 0 count; equal scores are ranked by doc_id, rows without one last.  NULL and
    empty texts have no terms: such items get no row, such documents are not counted.  Repeated rows
    of docs are ranked each, equal rows of items are answered once.  Terms are told apart by 64-bit
    hashes.  The texts are read once for each round of items.
    """
    found = None
    for number, queries in enumerate(query_rounds(items, "item_id", "text", round_terms)):
        answers = _answers(docs, queries, places).withColumn("round", F.lit(number))
        found = answers if found is None else found.unionByName(answers)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    best = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # First within groups of tasks, so that no task gets the answers of all others.
    for group in (["round", "query", "part"], ["round", "query"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= places)
    return found.select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return rank_documents(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
