"""Ranked search: the best matching documents of each query text, exactly.

A document's score sums, over the distinct terms of a query, the term's weight times a
saturating count (BM25 in whole numbers), so equal scores are equal everywhere.

*Index.*  Documents are indexed in shards of ``SHARD_DOCS``.  A term's postings, its
documents in order with the impact it has on each, get a sparse table of range maxima:
one row per power of two, so the greatest impact in any range of documents is the
greater of two entries.

*Best-first search.*  For a range of documents the sum of its terms' greatest impacts
bounds every score in it.  The search takes the range with the highest bound, scores the
document on which a single term has the greatest impact, and puts back what lies on
either side of it with new bounds.  It ends when no bound reaches the k-th best score so
far.  Ranges of up to ``LEAF_DOCS`` documents are scored at once.

Every task keeps its best documents per query; only those meet in a shuffle.  Queries
are served in blocks of about ``BLOCK_TERMS`` terms, which is all that tasks get of them.

Terms are runs of letters, digits and non-ASCII characters, A-Z in lower case.  Defined
cases: null texts have no terms; queries without terms, or terms without documents, find
nothing; rows that repeat a query id are one query; rows that repeat a document id are
ranked on their own; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbor.llm.segments import LOWER, segments, steps
from arbor.llm.storage import read_table, stored

BEST = 50
SHARD_BITS = 12
SHARD_DOCS = 1 << SHARD_BITS
LEAF_DOCS = 256
BLOCK_TERMS = 1_000_000
# First ranking step: parts of a query's candidates, so that none has them all.
PARTS = 64

_NOT_TERM = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_FOUND = "query bigint, id bigint, score bigint"


class Corpus(NamedTuple):
    """Documents that hold a term, and their terms with repeats."""
    documents: int
    terms: int


def term_weight(documents: int, holding: int) -> int:
    """The rarer a term, the more it weighs; 0 if every document holds it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weight: np.ndarray, times: np.ndarray, length: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What a term adds to the score of a document of ``length`` terms that holds it ``times`` times."""
    norm = 50 + 50 * length * corpus.documents // corpus.terms
    return weight * (1_000_000_000 * times // (1000 * times + 20 * norm))


def query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query, term): the distinct term hashes of each query."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in steps(batch.column(1)):
                words = segments(LOWER[data], offsets, _NOT_TERM)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + words.row)),
                                                  pa.array(words.hash.view(np.int64))], names=["query", "term"])

    return queries.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(run, "query bigint, term bigint").distinct()


def _counted(docs: DataFrame, id_col: str, text_col: str, wanted: np.ndarray) -> DataFrame:
    """Per document: its terms with repeats, and which of the ``wanted`` ones it holds how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in steps(batch.column(1)):
                rows = len(offsets) - 1
                words = segments(LOWER[data], offsets, _NOT_TERM)
                place = np.minimum(np.searchsorted(wanted, words.hash), len(wanted) - 1)
                hit = np.flatnonzero(wanted[place] == words.hash)
                held, times = np.unique(words.row[hit] * len(wanted) + place[hit], return_counts=True)
                at = np.searchsorted(held, np.arange(rows + 1) * len(wanted)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows), pa.array(np.bincount(words.row, minlength=rows)),
                    pa.ListArray.from_arrays(at, pa.array((held % len(wanted)).astype(np.int32))),
                    pa.ListArray.from_arrays(at, pa.array(times.astype(np.int32)))], names=["id", "length", "terms", "times"])

    return docs.select(F.col(id_col).cast("bigint"), text_col).mapInArrow(
        run, "id bigint, length bigint, terms array<int>, times array<int>")


def _holding(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each wanted term occurs; every task adds up its own first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.asarray(batch.column(0).flatten()), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    out = np.zeros(terms, np.int64)
    for term, n in counted.select("terms").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


class Shard:
    """Postings of up to SHARD_DOCS documents with range maxima over each term's impacts."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impact: np.ndarray):
        order = np.argsort(terms << SHARD_BITS | documents, kind="stable")
        self.keys = (terms << SHARD_BITS | documents)[order]
        self.document, self.impact = documents[order], impact[order]
        # The document rides along in the low bits, the first one winning among equal impacts.
        level = self.impact << SHARD_BITS | (SHARD_DOCS - 1 - self.document)
        longest = int(np.diff(np.flatnonzero(np.diff(terms[order], prepend=-1, append=-1))).max(initial=1))
        self.maxima = np.zeros((longest.bit_length(), len(level)), np.int64)
        self.maxima[0] = level
        for n in range(1, len(self.maxima)):
            half = 1 << (n - 1)
            self.maxima[n] = self.maxima[n - 1]
            np.maximum(self.maxima[n - 1][:-half], self.maxima[n - 1][half:], out=self.maxima[n][:-half])

    def ranges(self, terms: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Where the postings of each term for documents low to high - 1 begin and end."""
        base = terms << SHARD_BITS
        return np.searchsorted(self.keys, base + low), np.searchsorted(self.keys, base + high)

    def bound(self, begin: np.ndarray, end: np.ndarray) -> tuple[int, int]:
        """The summed greatest impacts of the ranges, and the document with the greatest one."""
        full = end > begin
        if not full.any():
            return 0, 0
        begin, end = begin[full], end[full]
        level = np.frexp(end - begin)[1] - 1
        most = np.maximum(self.maxima[level, begin], self.maxima[level, end - (1 << level)])
        return int((most >> SHARD_BITS).sum()), SHARD_DOCS - 1 - int(most.max() & (SHARD_DOCS - 1))

    def scores(self, begin: np.ndarray, end: np.ndarray, low: int, high: int) -> np.ndarray:
        """The full score of every document from low to high - 1."""
        sizes = end - begin
        at = np.arange(sizes.sum()) + np.repeat(begin - np.cumsum(sizes) + sizes, sizes)
        # Sums stay far below 2**53, so they are exact.
        return np.bincount(self.document[at] - low, self.impact[at], high - low).astype(np.int64)

    def search(self, terms: np.ndarray, k: int, least: int) -> list[tuple[int, int]]:
        """(score, document) of the k best with at least score ``least``, and perhaps a few more."""
        begin, end = self.ranges(terms, 0, SHARD_DOCS)
        held = terms[end > begin]
        best: list[int] = []  # the k highest scores so far
        found: list[tuple[int, int]] = []
        open_ranges: list[tuple[int, int, int, int]] = []

        def take(score: int, document: int) -> None:
            if score >= least:
                found.append((score, document))
                heapq.heappush(best, score)
                if len(best) > k:
                    heapq.heappop(best)

        def put(low: int, high: int) -> None:
            if low < high:
                most, top = self.bound(*self.ranges(held, low, high))
                if most >= max(least, best[0] if len(best) == k else 0):
                    heapq.heappush(open_ranges, (-most, low, high, top))

        put(0, SHARD_DOCS)
        while open_ranges:
            most, low, high, top = heapq.heappop(open_ranges)
            if len(best) == k and -most < best[0]:
                break
            if high - low <= LEAF_DOCS:
                scores = self.scores(*self.ranges(held, low, high), low, high)
                for n in np.flatnonzero(scores >= max(least, best[0] if len(best) == k else 0)):
                    take(int(scores[n]), low + int(n))
                continue
            take(int(self.scores(*self.ranges(held, top, top + 1), top, top + 1)[0]), top)
            put(low, top)
            put(top + 1, high)
        return found


def _best_of_each_task(counted: DataFrame, weights: np.ndarray, corpus: Corpus, queries: dict[int, np.ndarray], k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {q: [] for q in queries}

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            ids, length = (table[c].to_numpy() for c in ("id", "length"))
            place = np.empty(len(ids), np.int64)
            order = np.argsort(ids, kind="stable")
            place[order] = np.arange(len(ids))
            document = np.repeat(np.arange(len(ids)), table["terms"].combine_chunks().value_lengths())
            terms, times = (np.asarray(table[c].combine_chunks().flatten()).astype(np.int64) for c in ("terms", "times"))
            shard = Shard(place[document], terms, impacts(weights[terms], times, length[document], corpus))
            for query, wanted in queries.items():
                own = best[query]
                more = shard.search(wanted, k, max(1, -own[-1][0] if len(own) == k else 1))
                best[query] = heapq.nsmallest(k, own + [(-score, int(ids[order[d]])) for score, d in more])

        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, SHARD_DOCS - rows)
                batch = batch.slice(part.num_rows)
                held.append(part)
                rows += part.num_rows
                if rows == SHARD_DOCS:
                    search(held)
                    held, rows = [], 0
        if held:
            search(held)
        rows = [(q, i, -score) for q, own in best.items() for score, i in own]
        columns = zip(*rows) if rows else [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "id", "score"])

    return counted.where("length > 0").mapInArrow(run, _FOUND)


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id",
           query_text_col: str = "text", k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each query.

    Returns the query id, ``rank`` (from 1), the document id and ``score``; equal scores
    are ranked by document id.  Both ids must be integral.
    """
    terms = stored(query_terms(queries, query_col, query_text_col), "query-terms")
    blocks = -(-terms.count() // BLOCK_TERMS)
    found = None
    for block in range(blocks):
        rows = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toPandas()
        wanted, place = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
        held = {int(q): place[at].astype(np.int64) for q, at in rows.groupby("query").indices.items()}
        if not held:
            continue
        counted = stored(_counted(docs, id_col, text_col, wanted), "term-counts")
        corpus = Corpus(*counted.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first())
        weights = np.array([term_weight(corpus.documents, int(n)) for n in _holding(counted, len(wanted))], np.int64)
        more = _best_of_each_task(counted, weights, corpus, held, k)
        found = more if found is None else found.union(more)
    if found is None:
        found = docs.sparkSession.createDataFrame([], _FOUND)
    best_first = [F.desc("score"), F.asc("id")]
    for part in ([F.pmod(F.xxhash64("id"), F.lit(PARTS))], []):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy("query", *part).orderBy(*best_first))).where(F.col("rank") <= k)
    return found.select(F.col("query").alias(query_col), "rank", F.col("id").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
