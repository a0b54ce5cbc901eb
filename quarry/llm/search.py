"""Ranked lexical search of a whole corpus, by bounds between a tree of items and trees of documents.

A document is a vector over the items' terms.  Every node of a tree holds the largest value that any
of its members has in each coordinate, so the product of an item node and a document node is at least
the score of each pair below them.  Where it stays under the weakest score that the node's items still
accept, the whole batch of pairs is left out, and no result changes.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import map_texts, record_batch
from quarry.llm.exchange import stored
from quarry.llm.wordhash import byte_set, words_of
from quarry.session import table_path

BEST = 10
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
OUTSIDE = byte_set(bytes(x for x in range(128) if not chr(x).isalnum()))
#: Items are searched for in blocks of about this many terms, which every task gets.
BLOCK_TERMS = 500_000
#: Documents that give the first lower limits of the items' weakest scores.
FIRST_DOCUMENTS = 20_000
#: Values of a batch of documents, and children of a document node.
BATCH_VALUES, BRANCHES = 1 << 22, 4
#: Bounds are summed in doubles; this covers what rounding takes away.
ROUNDING = 1 + 1e-9


@dataclass
class Vectors:
    """Sparse rows: row i has the values `values[offsets[i]:offsets[i + 1]]` for those terms."""

    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def order(self, size: int, least: int) -> np.ndarray:
        """The rows in an order that puts similar ones side by side, over `size` terms.

        Halves are split again and again by how much a row shares with the half's heaviest row.
        """
        counts = np.diff(self.offsets)
        owner = np.repeat(np.arange(len(counts)), counts)
        weight = np.bincount(owner, self.values, len(counts))
        done, open_ = [], [np.arange(len(counts))]
        while open_:
            rows = open_.pop()
            if len(rows) <= least:
                done.append(rows)
                continue
            pivot = rows[np.argmax(weight[rows])]
            table = np.zeros(size)
            part = slice(self.offsets[pivot], self.offsets[pivot + 1])
            table[self.terms[part]] = self.values[part]
            shared = np.array([table[self.terms[self.offsets[i] : self.offsets[i + 1]]].sum() for i in rows])
            rows = rows[np.argsort(-shared, kind="stable")]
            open_ += [rows[len(rows) // 2 :], rows[: len(rows) // 2]]
        return np.concatenate(done) if done else np.arange(0)


@dataclass
class ItemNode:
    """Items below a node, the terms that any of them has, and each term's largest weight there."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    children: list[ItemNode] = field(default_factory=list)


def item_tree(items: Vectors, rows: np.ndarray) -> ItemNode:
    """A binary tree over rows that are in order; each leaf is one item."""
    if len(rows) == 1:
        part = slice(items.offsets[rows[0]], items.offsets[rows[0] + 1])
        return ItemNode(rows, items.terms[part], items.values[part])
    both = [item_tree(items, x) for x in (rows[: len(rows) // 2], rows[len(rows) // 2 :])]
    terms, at = np.unique(np.concatenate([x.terms for x in both]), return_inverse=True)
    weights = np.zeros(len(terms), np.int64)
    np.maximum.at(weights, at, np.concatenate([x.weights for x in both]))
    return ItemNode(rows, terms, weights, both)


class Search:
    """The best documents of each item so far, fed with one batch of documents after another."""

    def __init__(self, root: ItemNode, terms: int, floor: np.ndarray, best: int):
        """floor: for each item, a score that its last result reaches at least."""
        self.root, self.terms, self.best = root, terms, best
        self.weakest = np.maximum(floor, 1)
        self.found: list[list[tuple]] = [[] for _ in floor]

    def add(self, ids: list, documents: Vectors) -> None:
        """Look for better results among these documents."""
        order = documents.order(self.terms, 2 * BRANCHES**2)
        depth = math.ceil(math.log(max(len(ids), 1), BRANCHES))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        level = np.zeros((BRANCHES**depth, self.terms))
        level[np.repeat(place, np.diff(documents.offsets)), documents.terms] = documents.values
        self.ids, self.levels = [ids[i] for i in order], [level]
        for _ in range(depth):
            self.levels.append(self.levels[-1].reshape(-1, BRANCHES, self.terms).max(1))
        self._visit(self.root, depth, np.zeros(1, np.int64))

    def _visit(self, node: ItemNode, height: int, nodes: np.ndarray) -> None:
        """Compare an item node with document nodes of one height, and go on with the pairs that may hold a result."""
        bounds = self.levels[height][np.ix_(nodes, node.terms)] @ node.weights.astype(float)
        nodes = nodes[bounds * ROUNDING >= self.weakest[node.items].min()]
        if not len(nodes):
            return
        if not height and not node.children:
            self._offer(node, nodes)
            return
        if height:
            nodes = (nodes[:, None] * BRANCHES + np.arange(BRANCHES)).reshape(-1)
        for child in node.children or [node]:
            self._visit(child, max(height - 1, 0), nodes)

    def _offer(self, node: ItemNode, rows: np.ndarray) -> None:
        """Score documents exactly for one item and keep the best; equal scores go by id, null last."""
        item = node.items[0]
        scores = self.levels[0][np.ix_(rows, node.terms)].astype(np.int64) @ node.weights
        enough = max(self.weakest[item], np.partition(scores, -self.best)[-self.best] if len(scores) > self.best else 0)
        new = [(-int(s), self.ids[i] is None, self.ids[i]) for i, s in zip(rows, scores, strict=True) if s >= enough and i < len(self.ids)]
        self.found[item] = heapq.nsmallest(self.best, self.found[item] + new)
        if len(self.found[item]) == self.best:
            self.weakest[item] = max(self.weakest[item], -self.found[item][-1][0])


def term_counts(docs: DataFrame, id_column: str, column: str, vocabulary: np.ndarray) -> DataFrame:
    """(id, n, terms, times) of each document with a term: n of all terms, and how often it has those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    fields = f"id {docs.schema[id_column].dataType.simpleString()},n bigint,terms binary,times binary"

    def count(parts):
        known = shared.value
        for batch, texts in parts:
            words = words_of(texts, lower=True, separators=OUTSIDE)
            at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
            has = known[at] == words.hashes
            pair, times = np.unique(words.owner()[has] * len(known) + at[has], return_counts=True)
            edges = np.searchsorted(pair, np.arange(len(texts) + 1) * len(known))
            terms, times = (pair % len(known)).astype(np.uint32), times.astype(np.uint32)
            packed = [[x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)] for x in (terms, times)]
            yield batch.column("id"), words.lengths(), *packed

    rows = docs.select(docs[id_column].alias("id"), docs[column].alias("text"))
    return map_texts(rows, "text", fields, count).where("n > 0")


def document_counts(vectors: DataFrame, size: int) -> np.ndarray:
    """The number of documents that hold each term of the vocabulary."""

    def count(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.uint32), minlength=size)
        held = np.flatnonzero(total)
        yield record_batch("term int,n bigint", [held, total[held]])

    counts = np.zeros(size, np.int64)
    for r in vectors.select("terms").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect():
        counts[r.term] = r.n
    return counts


def batches_of(batches: Iterator[pa.RecordBatch], rows: int, documents: int, words: int) -> Iterator[tuple[list, Vectors]]:
    """Ids and vectors of up to `rows` documents; values are what each term adds to a score per unit of its weight."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            part = batch.slice(low, rows)
            terms = part.column("terms").to_pylist()
            # A document's length against the average one, in hundredths, damped to nine tenths.
            length = np.array([10 + 90 * n * documents // words for n in part.column("n").to_pylist()], np.int64)
            counts = np.array([len(x) // 4 for x in terms])
            times = np.frombuffer(b"".join(part.column("times").to_pylist()), np.uint32).astype(np.int64)
            values = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(length, counts))
            offsets = np.concatenate([[0], np.cumsum(counts)])
            yield part.column("id").to_pylist(), Vectors(offsets, np.frombuffer(b"".join(terms), np.uint32).astype(np.int64), values)


def best_documents(vectors: DataFrame, root: ItemNode, terms: int, floor: np.ndarray, totals: tuple[int, int], best: int) -> DataFrame:
    """(item, id, score, rank): each item's best documents."""
    shared = vectors.sparkSession.sparkContext.broadcast((root, floor))
    fields = f"item int,id {vectors.schema['id'].dataType.simpleString()},score bigint"
    kind = vectors.schema["id"].dataType
    rows = max(BRANCHES**2, BRANCHES ** int(math.log(max(BATCH_VALUES // terms, 1), BRANCHES)))

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        search = Search(shared.value[0], terms, shared.value[1], best)
        for ids, documents in batches_of(batches, rows, *totals):
            search.add(ids, documents)
        found = [(i, x[2], -x[0]) for i, some in enumerate(search.found) for x in some]
        items, ids, scores = zip(*found, strict=True) if found else ([], [], [])
        yield record_batch(fields, [items, pa.array(ids, to_arrow_type(kind)), scores])

    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last())
    return vectors.mapInArrow(run, fields).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_block(docs: DataFrame, id_column: str, column: str, item_ids: list, item_terms: list[np.ndarray], best: int) -> DataFrame:
    """(item, id, score, rank) for one block of items, item being the position in the block."""
    vocabulary = np.unique(np.concatenate(item_terms))
    vectors = stored(term_counts(docs, id_column, column, vocabulary), "term-counts")
    documents, words = vectors.agg(F.count("*"), F.sum("n")).first()
    words = words or 1
    held = document_counts(vectors, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    terms = [np.searchsorted(vocabulary, x) for x in item_terms]
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in terms])])
    items = Vectors(offsets, np.concatenate(terms), weights[np.concatenate(terms)])
    root = item_tree(items, items.order(len(vocabulary), 1))
    floor = np.zeros(len(item_ids), np.int64)
    if documents > 2 * FIRST_DOCUMENTS:
        some = vectors.sample(FIRST_DOCUMENTS / documents, seed=1)
        for r in best_documents(some, root, len(vocabulary), floor, (documents, words), best).where(F.col("rank") == best).collect():
            floor[r.item] = r.score
    return best_documents(vectors, root, len(vocabulary), floor, (documents, words), best)


def rank_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", item_column: str = "item_id", column: str = "text",
                   best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the documents that fit each item best, under the names of the id columns.

    Terms are compared with A-Z in lower case.  A score sums over an item's distinct terms: rare terms
    count more, repeats in a document less and less, and long documents need more of them.  Scores
    are integers above 0.  Equal scores rank by id, null last.  Items that are equal in id and text
    count once; items and documents without a term have no results.
    """
    spark = docs.sparkSession
    kinds = [docs.schema[id_column].dataType.simpleString(), items.schema[item_column].dataType.simpleString()]

    def distinct(parts):
        for batch, texts in parts:
            words = words_of(texts, lower=True, separators=OUTSIDE)
            sets = [np.unique(words.hashes[a:b]) for a, b in zip(words.offsets[:-1], words.offsets[1:], strict=True)]
            yield batch.column("id"), [x.tobytes() for x in sets], [len(x) for x in sets]

    rows = items.select(items[item_column].alias("id"), items[column].alias("text")).distinct()
    asked = stored(map_texts(rows, "text", f"id {kinds[1]},terms binary,n bigint", distinct).where("n > 0"), "items")
    blocks = math.ceil((asked.agg(F.sum("n")).first()[0] or 0) / BLOCK_TERMS)
    result = spark.createDataFrame([], f"`{item_column}` {kinds[1]}, rank int, `{id_column}` {kinds[0]}, score bigint")
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("id", "terms"), F.lit(blocks)) == i).collect()
        if block:
            found = search_block(docs, id_column, column, [r.id for r in block], [np.frombuffer(r.terms, np.uint64) for r in block], best)
            names = spark.createDataFrame([(k, r.id) for k, r in enumerate(block)], f"item int, `{item_column}` {kinds[1]}")
            found = found.withColumnRenamed("id", id_column).join(F.broadcast(names), "item")
            result = result.union(found.select(item_column, "rank", id_column, "score"))
    return result


def benchmark_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(table_path(sf_dir, x)) for x in ("documents", "benchmark"))
    return rank_documents(docs, items)
