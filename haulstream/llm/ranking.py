"""Ranked lexical search with a tree of documents and branch and bound.

Of each document only the terms that some query has are kept, most frequent first. Documents that begin with
the same terms share a path of a tree. The highest term counts and the shortest document of a subtree bound
every score in it, so a query enters only subtrees that can still reach its best ten.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.llm.prints import text_blocks, word_prints
from haulstream.llm.tables import read_corpus, text_parts

#: Documents in one tree, and in a subtree that is scored without another look at bounds.
_TREE, _LEAF = 8192, 64


@dataclass(frozen=True)
class Queries:
    """Queries as runs of term numbers; terms are numbered from the most frequent in the corpus."""

    items: list
    vocabulary: np.ndarray  # fingerprints in order, with the numbers of their terms
    numbers: np.ndarray
    weights: np.ndarray
    terms: np.ndarray  # of all queries, one after the other, repeats included
    starts: np.ndarray


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, and all their terms."""

    documents: int
    terms: int


def _query_terms(items: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all terms of (item_id, text) pairs, and where each item's begin and the last's end."""
    prints, bounds = [np.empty(0, np.uint64)], [0]
    for _, data, rows in text_blocks(pa.array([text for _, text in items], pa.string())):
        found, _, _, words = word_prints(data, rows)
        prints.append(found)
        bounds += list(words[1:] + bounds[-1])
    return np.concatenate(prints), np.array(bounds)


def _term_counts(column: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of rows: the first, terms in each, and (row, place in ``vocabulary``, occurrences) of the terms it holds."""
    for first, data, rows in text_blocks(column):
        prints, _, _, words = word_prints(data, rows)
        at = np.minimum(np.searchsorted(vocabulary, prints), len(vocabulary) - 1)
        known = vocabulary[at] == prints
        row = np.repeat(np.arange(len(rows) - 1), np.diff(words))
        pairs, counts = np.unique(row[known] * len(vocabulary) + at[known], return_counts=True)
        yield first, np.diff(words), pairs // len(vocabulary), pairs % len(vocabulary), counts


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[Corpus, np.ndarray]:
    """Size of the corpus, and how many documents hold each term of ``vocabulary``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, terms = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, sizes, _, at, _ in _term_counts(batch.column("text"), vocabulary):
                documents += int((sizes > 0).sum())
                terms += int(sizes.sum())
                holding += np.bincount(at, minlength=len(vocabulary))
        some = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(some, (-1, -2))), pa.array(np.append(holding[some], (documents, terms)))],
                                         ["term", "documents"])

    counts = docs.select("text").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents"))
    found = dict(map(tuple, counts.collect()))
    return Corpus(found.pop(-1, 0), found.pop(-2, 0)), np.array([found.get(k, 0) for k in range(len(vocabulary))], np.int64)


class _Best:
    """The highest-scoring documents of each query so far; equal scores go to the smaller doc_id."""

    def __init__(self, queries: int, most: int):
        self.scores = np.zeros((queries, most), np.int64)
        self.ids = np.full((queries, most), np.iinfo(np.int64).max)

    def least(self) -> np.ndarray:
        """What a document must reach to matter."""
        return np.maximum(self.scores[:, -1], 1)

    def add(self, queries: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """``scores`` has a row per query and a column per document."""
        scores = np.concatenate((self.scores[queries], scores), axis=1)
        ids = np.concatenate((self.ids[queries], np.broadcast_to(ids, (len(queries), len(ids)))), axis=1)
        order = np.lexsort((ids, -scores), axis=1)[:, : self.scores.shape[1]]
        self.scores[queries] = np.take_along_axis(scores, order, 1)
        self.ids[queries] = np.take_along_axis(ids, order, 1)


class DocumentTree:
    """Documents by their terms, most frequent first. A node is a set of documents that begin alike; small sisters are one."""

    def __init__(self, ids: np.ndarray, shortness: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray, queries: Queries):
        self.ids, self.shortness, self.bounds, self.terms, self.counts, self.queries = ids, shortness, bounds, terms, counts, queries
        self.sizes = np.diff(bounds)
        self.query = np.repeat(np.arange(len(queries.items)), np.diff(np.append(queries.starts, len(queries.terms))))

    def _impacts(self, terms: np.ndarray, counts: np.ndarray, shortness: np.ndarray | int) -> np.ndarray:
        return self.queries.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * shortness))

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(document's place in ``docs``, place in terms) of all their terms."""
        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        return np.repeat(np.arange(len(docs)), sizes), np.arange(ends[-1]) + np.repeat(self.bounds[docs] - ends + sizes, sizes)

    def search(self, best: _Best) -> None:
        nodes = [(np.arange(len(self.ids)), 0)]
        while nodes:
            docs, depth = nodes.pop()
            asking = np.flatnonzero(self._highest(docs) >= best.least())
            if not len(asking):
                continue
            if len(docs) <= _LEAF:
                self._score(docs, asking, best)
                continue
            branches, depth = self._branches(docs, depth)
            nodes += [(branch, depth + 1) for branch in branches]

    def _highest(self, docs: np.ndarray) -> np.ndarray:
        """For each query a bound on the scores of ``docs``."""
        _, at = self._entries(docs)
        most = np.zeros(len(self.queries.weights), np.int64)
        np.maximum.at(most, self.terms[at], self.counts[at])
        held = np.flatnonzero(most)
        most[held] = self._impacts(held, most[held], self.shortness[docs].min())
        return np.add.reduceat(most[self.queries.terms], self.queries.starts)

    def _branches(self, docs: np.ndarray, depth: int) -> tuple[list[np.ndarray], int]:
        """``docs`` by the first term, from ``depth`` on, that not all share; equal ones in pieces."""
        while True:
            going = self.sizes[docs] > depth
            term = np.full(len(docs), -1)
            term[going] = self.terms[self.bounds[docs[going]] + depth]
            if (term != term[0]).any():
                order = np.argsort(term, kind="stable")
                cuts, kept_cuts = [0, *(np.flatnonzero(np.diff(term[order])) + 1).tolist(), len(docs)], [0]
                for cut, after in zip(cuts[1:], cuts[2:], strict=False):
                    if after - kept_cuts[-1] > _LEAF:
                        kept_cuts.append(cut)
                return np.split(docs[order], kept_cuts[1:]), depth
            if term[0] < 0:
                docs = docs[np.argsort(self.shortness[docs], kind="stable")]
                return [docs[k: k + _LEAF] for k in range(0, len(docs), _LEAF)], depth
            depth += 1

    def _score(self, docs: np.ndarray, asking: np.ndarray, best: _Best) -> None:
        row, at = self._entries(docs)
        held, column = np.unique(self.terms[at], return_inverse=True)
        impacts = np.zeros((len(held) + 1, len(docs)), np.int64)  # the last row stands for terms that none holds
        impacts[column, row] = self._impacts(self.terms[at], self.counts[at], self.shortness[docs[row]])
        asked = np.isin(self.query, asking)
        terms = self.queries.terms[asked]
        place = np.minimum(np.searchsorted(held, terms), len(held) - 1)
        place[held[place] != terms] = len(held)
        starts = np.flatnonzero(np.diff(self.query[asked], prepend=-1))
        scores = np.add.reduceat(impacts[place], starts, axis=0)
        reaching = (scores >= best.least()[asking, None]).any(axis=1)
        if reaching.any():
            best.add(asking[reaching], scores[reaching], self.ids[docs])


def _search(queries: Queries, corpus: Corpus, most: int):
    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[DocumentTree]:
        held = []
        for batch in batches:
            ids = batch.column("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
            for first, sizes, rows, at, counts in _term_counts(batch.column("text"), queries.vocabulary):
                terms = queries.numbers[at]
                order = np.lexsort((terms, rows))
                some, lengths = np.unique(rows, return_counts=True)  # documents without a query's term can't score
                shortness = 25 + 75 * sizes[some] * corpus.documents // corpus.terms if len(some) else some
                held.append((ids[first + some], shortness, lengths, terms[order], counts[order]))
                if sum(len(x[0]) for x in held) >= _TREE:
                    yield tree(held)
                    held = []
        yield tree(held)

    def tree(held: list) -> DocumentTree:
        ids, shortness, lengths, terms, counts = (np.concatenate(x) for x in zip(*held, strict=True)) if held else [np.empty(0, np.int64)] * 5
        return DocumentTree(ids, shortness, np.concatenate(([0], np.cumsum(lengths))), terms, counts, queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(len(queries.items), most)
        for some in trees(batches):
            if len(some.ids):
                some.search(best)
        query, place = np.nonzero(best.scores)
        ids = best.ids[query, place]
        yield pa.RecordBatch.from_arrays(
            [pa.array(query.astype(np.int32)), pa.array([queries.items[k] for k in query], pa.int64()),
             pa.array(ids, mask=ids == np.iinfo(np.int64).max), pa.array(best.scores[query, place])], ["query", "item_id", "doc_id", "score"])

    return search


def ranked_documents(docs: DataFrame, queries: DataFrame, most: int = 10, bytes_at_once: int = 1 << 20) -> DataFrame:
    """The ``most`` highest-scoring documents of ``docs`` (doc_id, text) for each of ``queries`` (item_id, text).

    Columns: item_id, rank (from 1), doc_id and score, above 0. Terms are runs of letters and digits of the whole
    text, ASCII case ignored; a query's repeated terms count again. Scores are BM25 with k1 = 0.8 and
    b = 0.75 in whole numbers. Equal scores go by doc_id, null last; repeated documents are ranked one by one.
    Equal rows of ``queries`` are asked once; several texts of one item_id are each ranked on their own. Null and
    empty texts neither find nor are found, and an empty table on either side gives no rows. Other columns are
    ignored. Queries are sent to the documents ``bytes_at_once`` at a time, each time reading all documents.
    """
    result = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for items in text_parts(queries.select("item_id", "text").distinct(), bytes_at_once):
        prints, bounds = _query_terms(items)
        if not len(prints):
            continue
        vocabulary, at = np.unique(prints, return_inverse=True)
        corpus, holding = _statistics(docs, vocabulary)
        numbers = np.empty(len(vocabulary), np.int64)
        frequent = np.argsort(-holding, kind="stable")
        numbers[frequent] = np.arange(len(vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * corpus.documents + 2) / (2 * df + 1))) for df in holding[frequent].tolist()], np.int64)
        asking = np.flatnonzero(np.diff(bounds))
        asked = Queries([items[k][0] for k in asking], vocabulary, numbers, weights, numbers[at], bounds[asking])
        found = docs.select("doc_id", "text").mapInArrow(_search(asked, corpus, most), "query int, item_id long, doc_id long, score long")
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
        result = result.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return result


def documents_for_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
