"""Scoring texts with a class-based n-gram model.

The probability of a word is that of its class after the class before it, times that of the word
within its class.  Exchange clustering finds the classes: in each sweep, every word that training saw
twice or more moves to the class that makes the corpus likeliest, given what the word follows.  Words
that training saw once form a class of their own, which also stands for words it never saw.

What a word follows is counted by context: the start of a text and each of the most frequent words is
one of its own, and all other words share the remaining ones by hash.  So what a sweep must know of
the whole corpus is a table of contexts and classes, whose size does not depend on the corpus; the
words themselves stay in Spark, each with its contexts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import map_texts, record_batch
from quarry.llm.exchange import by_bucket, in_chunks, stored, texts_of
from quarry.llm.language import held_out
from quarry.llm.wordhash import words_of
from quarry.session import table_path

CLASSES = 120
RARE, END = CLASSES, CLASSES + 1
KINDS = CLASSES + 2
SWEEPS = 4
SMOOTHING = 5.0
#: Contexts: those of frequent words, those that other words share, and the start of a text.
FREQUENT, SHARED = 400, 111
START = FREQUENT + SHARED
CONTEXTS = START + 1
#: About how many counts are compared with all classes at a time.
BLOCK_COUNTS = 1 << 14


def exchange(kinds: np.ndarray, word: np.ndarray, context: np.ndarray, times: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each word in which its contexts are likeliest, given where all other words are.

    word (sorted), context and times say how often each word follows each context; kinds are the
    words' classes so far, and table counts the classes (columns) after each context (rows).  A
    class's share of a context is smoothed by that of all words, so an empty class draws few.  As
    the shares stay as they are meanwhile, any number of words can move at once.  RARE is the class
    of words without a place yet, which none moves to.
    """
    best, sizes = kinds.copy(), table.sum(0)
    usual = SMOOTHING * (table.sum(1) + 1) / (table.sum() + len(table))
    shares = np.log((table[:, :RARE] + usual[:, None]) / (sizes[:RARE] + SMOOTHING))
    begins = np.flatnonzero(np.diff(word, prepend=-1))
    ends, low = np.append(begins[1:], len(word)), 0
    while low < len(begins):
        high = max(low + 1, int(np.searchsorted(ends, begins[low] + BLOCK_COUNTS, "right")))
        first, part = begins[low:high], slice(begins[low], ends[high - 1])
        low = high
        at, n, rows = word[first], times[part], context[part]
        fit = np.add.reduceat(shares[rows] * n[:, None], first - first[0])
        # In its own class, a word is compared with the others only.
        placed = np.flatnonzero(kinds[at] != RARE)
        own, total = kinds[word[part]], np.add.reduceat(n, first - first[0])
        rest = n * np.log(np.maximum(table[rows, own] - n, 0) + usual[rows])
        alone = np.add.reduceat(rest, first - first[0]) - total * np.log(np.maximum(sizes[kinds[at]] - total, 0) + SMOOTHING)
        fit[placed, kinds[at[placed]]] = alone[placed]
        best[at] = fit.argmax(1)
    return best


@dataclass
class Totals:
    """Counts over the training words (ends of texts included): all, distinct, seen once, seen twice, texts."""

    words: int
    distinct: int
    once: int
    twice: int
    texts: int


def count_words(training: DataFrame, buckets: int) -> DataFrame:
    """The vocabulary: in each bucket, the sorted hashes of its words and how often each occurs."""

    def count(parts):
        for _, texts in parts:
            keys, counts = np.unique(words_of(texts, lower=True).hashes, return_counts=True)
            found = list(by_bucket(keys, buckets))
            yield ([b for b, _ in found], [keys[s].tobytes() for _, s in found],
                   [counts[s].astype(np.int64).tobytes() for _, s in found])

    def add(table: pa.Table) -> pa.Table:
        keys, inverse = np.unique(np.concatenate([np.frombuffer(x, np.uint64) for x in table.column("keys").to_pylist()]),
                                  return_inverse=True)
        counts = np.bincount(inverse, np.concatenate([np.frombuffer(x, np.int64) for x in table.column("counts").to_pylist()]))
        return pa.Table.from_batches([record_batch("bucket int,keys binary,counts binary", [
            [table.column("bucket")[0].as_py()], [keys.tobytes()], [counts.astype(np.int64).tobytes()]])])

    fields = "bucket int, keys binary, counts binary"
    return map_texts(training, "text", fields, count).groupBy("bucket").applyInArrow(add, fields)


def vocabulary_totals(vocabulary: DataFrame, texts: int) -> tuple[Totals, np.ndarray]:
    """Sums over the vocabulary, and the hashes of its most frequent words, the most frequent first."""

    def sums(batches):
        for batch in batches:
            for row in batch.column("counts").to_pylist():
                n = np.frombuffer(row, np.int64)
                yield record_batch("words bigint,known bigint,once bigint,twice bigint",
                                   [[int(n.sum())], [len(n)], [int((n == 1).sum())], [int((n == 2).sum())]])

    def frequent(batches):
        for batch in batches:
            for keys, counts in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                keys, counts = np.frombuffer(keys, np.int64), np.frombuffer(counts, np.int64)
                top = np.argsort(-counts, kind="stable")[:FREQUENT]
                yield record_batch("word bigint,n bigint", [keys[top], counts[top]])

    found = vocabulary.mapInArrow(sums, "words bigint, known bigint, once bigint, twice bigint").agg(
        *(F.coalesce(F.sum(x), F.lit(0)) for x in ("words", "known", "once", "twice"))).first()
    top = vocabulary.mapInArrow(frequent, "word bigint, n bigint").orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    ends = texts > 0
    return (Totals(found[0] + texts, found[1] + ends, found[2], found[3], texts),
            np.array([r.word for r in top], np.int64).view(np.uint64))


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The place of each key among sorted ones, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def context_counts(training: DataFrame, vocabulary: DataFrame, frequent: np.ndarray, buckets: int) -> DataFrame:
    """The vocabulary, without classes yet, and how often each recurring word follows each context.

    In each bucket, word (places among its keys, sorted), context and times are arrays of equal length.
    """

    def follow(parts):
        for _, texts in parts:
            words = words_of(texts, lower=True)
            if not len(words.hashes):
                continue
            at = find(frequent, words.hashes)
            own = np.where(at >= 0, at, FREQUENT + (words.hashes % np.uint64(SHARED)).astype(np.int64))
            before = np.concatenate([[START], own[:-1]])
            before[words.offsets[:-1][words.lengths() > 0]] = START
            keys, inverse = np.unique(words.hashes, return_inverse=True)
            pairs, times = np.unique(inverse * CONTEXTS + before, return_counts=True)
            ends = np.searchsorted(pairs, np.arange(len(keys) + 1) * CONTEXTS)
            found = list(by_bucket(keys, buckets))
            spans = [slice(ends[s.start], ends[s.stop]) for _, s in found]
            yield ([b for b, _ in found], [keys[s].tobytes() for _, s in found],
                   [np.diff(ends[s.start : s.stop + 1]).astype(np.uint16).tobytes() for _, s in found],
                   [(pairs[s] % CONTEXTS).astype(np.uint16).tobytes() for s in spans],
                   [times[s].astype(np.uint32).tobytes() for s in spans])

    def gather(left: pa.Table, right: pa.Table) -> pa.Table:
        result = []
        for bucket, keys, counts in zip(*(left.column(x).to_pylist() for x in ("bucket", "keys", "counts")), strict=True):
            words, recurs = np.frombuffer(keys, np.uint64), np.frombuffer(counts, np.int64) > 1
            pairs, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for k, s, c, n in zip(*(right.column(x).to_pylist() for x in ("keys", "sizes", "context", "times")), strict=True):
                at = np.repeat(np.searchsorted(words, np.frombuffer(k, np.uint64)), np.frombuffer(s, np.uint16))
                kept = recurs[at]
                pairs.append(at[kept] * CONTEXTS + np.frombuffer(c, np.uint16)[kept])
                times.append(np.frombuffer(n, np.uint32)[kept])
            pairs, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
            times = np.bincount(inverse, np.concatenate(times), len(pairs)).astype(np.int64)
            kinds = np.full(len(words), RARE, np.uint8)
            result.append((bucket, keys, counts, kinds.tobytes(), (pairs // CONTEXTS).astype(np.int32).tobytes(),
                           (pairs % CONTEXTS).astype(np.uint16).tobytes(), times.tobytes()))
        return pa.Table.from_batches([record_batch(CLUSTERED, list(zip(*result, strict=True)) or [[]] * 7)])

    seen = map_texts(training, "text", "bucket int, keys binary, sizes binary, context binary, times binary", follow)
    return vocabulary.groupBy("bucket").cogroup(seen.groupBy("bucket")).applyInArrow(gather, CLUSTERED)


CLUSTERED = "bucket int, keys binary, counts binary, kinds binary, word binary, context binary, times binary"


def unpack_contexts(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """keys, kinds, word, context and times of each bucket."""
    fields = {"keys": np.uint64, "kinds": np.uint8, "word": np.int32, "context": np.uint16, "times": np.int64}
    for row in zip(*(batch.column(x).to_pylist() for x in fields), strict=True):
        yield [np.frombuffer(x, t) for x, t in zip(row, fields.values(), strict=True)]


def count_classes(kinds: np.ndarray, word: np.ndarray, context: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How often a word of each class (column) follows each context (row)."""
    cells = context.astype(np.int64) * (CLASSES + 1) + kinds[word]
    return np.bincount(cells, times, CONTEXTS * (CLASSES + 1)).reshape(CONTEXTS, -1)


def class_table(clustered: DataFrame) -> np.ndarray:
    """The class counts of the whole vocabulary."""

    def add(batches):
        total = np.zeros((CONTEXTS, CLASSES + 1))
        for batch in batches:
            for _, *row in unpack_contexts(batch):
                total += count_classes(*row)
        seen = np.flatnonzero(total)
        yield record_batch("cell int,n bigint", [seen, total.reshape(-1)[seen].astype(np.int64)])

    table = np.zeros(CONTEXTS * (CLASSES + 1))
    for r in clustered.mapInArrow(add, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).collect():
        table[r.cell] = r.n
    return table.reshape(CONTEXTS, -1)


def cluster_frequent(clustered: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First classes of the frequent words (sorted hashes), and the class counts of these words alone.

    They move one after another, as each changes the counts a lot.  At most FREQUENT * CONTEXTS
    counts come here for it.
    """

    def pick(batches):
        for batch in batches:
            for keys, _, word, context, times in unpack_contexts(batch):
                at = find(frequent, keys)[word]
                has = at >= 0
                yield record_batch("word int,context int,times bigint", [at[has], context[has], times[has]])

    rows = clustered.mapInArrow(pick, "word int, context int, times bigint").toPandas().sort_values(["word", "context"])
    word, context, times = (rows[x].to_numpy(np.int64) for x in rows)
    kinds = np.arange(len(frequent)) % CLASSES
    table = count_classes(kinds, word, context, times)
    edges = np.searchsorted(word, np.arange(len(frequent) + 1))
    for _ in range(SWEEPS):
        for w in np.flatnonzero(np.diff(edges)):
            part = slice(edges[w], edges[w + 1])
            best = exchange(kinds, word[part], context[part], times[part], table)[w]
            table[context[part], kinds[w]] -= times[part]
            table[context[part], best] += times[part]
            kinds[w] = best
    return kinds, table


def cluster(clustered: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The vocabulary with a class for each word.

    The frequent words begin where they suit each other.  In each of SWEEPS sweeps, every recurring
    word of the corpus may move, the frequent ones included.
    """
    first, table = cluster_frequent(clustered, frequent)
    for sweep in range(SWEEPS):
        shared = clustered.sparkSession.sparkContext.broadcast(table)

        def move(batches, shared=shared, begin=sweep == 0):
            for batch in batches:
                moved = []
                for keys, kinds, *row in unpack_contexts(batch):
                    if begin and len(frequent):
                        at = find(frequent, keys)
                        kinds = np.where(at >= 0, first[at], kinds)
                    moved.append(exchange(kinds, *row, shared.value).astype(np.uint8).tobytes())
                yield batch.set_column(batch.schema.get_field_index("kinds"), "kinds", pa.array(moved, pa.binary()))

        clustered = stored(clustered.mapInArrow(move, CLUSTERED), "word-classes")
        if sweep < SWEEPS - 1:
            table = class_table(clustered)
    return clustered.select("bucket", "keys", "counts", "kinds")


def look_up(docs: DataFrame, chunk_column: str, vocabulary: DataFrame, buckets: int) -> DataFrame:
    """Per chunk and bucket: the chunk's words that the vocabulary has, their counts and classes."""

    def ask(table: pa.Table) -> pa.Table:
        keys = np.unique(words_of(texts_of(table, "text"), lower=True).hashes)
        found = list(by_bucket(keys, buckets))
        return pa.Table.from_batches([record_batch("bucket int,chunk int,keys binary", [
            [b for b, _ in found], [table.column(chunk_column)[0].as_py()] * len(found), [keys[s].tobytes() for _, s in found]])])

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        rows = []
        if known.num_rows:
            words, counts, kinds = (np.frombuffer(known.column(c)[0].as_py(), t)
                                    for c, t in (("keys", np.uint64), ("counts", np.int64), ("kinds", np.uint8)))
            for chunk, keys in zip(asked.column("chunk").to_pylist(), asked.column("keys").to_pylist(), strict=True):
                keys = np.frombuffer(keys, np.uint64)
                at = find(words, keys)
                has = at >= 0
                rows.append((chunk, keys[has].tobytes(), counts[at[has]].tobytes(), kinds[at[has]].tobytes()))
        return pa.Table.from_batches([record_batch("chunk int,keys binary,counts binary,kinds binary",
                                                   list(zip(*rows, strict=True)) or [[]] * 4)])

    return (docs.groupBy(chunk_column).applyInArrow(ask, "bucket int, chunk int, keys binary").groupBy("bucket")
            .cogroup(vocabulary.groupBy("bucket")).applyInArrow(answer, "chunk int, keys binary, counts binary, kinds binary"))


SCORED = "held_out boolean, n_tokens bigint, n_known bigint, base double, words double, pairs binary"


def describe(docs: DataFrame, chunk_column: str, answers: DataFrame, totals: Totals) -> DataFrame:
    """Per document: what its score needs besides the class transitions, and how often each pair of classes occurs."""
    fields = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCORED}"
    scale = np.log10(totals.words + totals.distinct + 1)
    end = np.log10(totals.texts + 1)

    def run(table: pa.Table, known: pa.Table) -> pa.Table:
        words = words_of(texts_of(table, "text"), lower=True)
        texts = table.num_rows
        keys, counts, kinds = (np.concatenate([np.frombuffer(x, t) for x in known.column(c).to_pylist()] or [np.zeros(0, t)])
                             for c, t in (("keys", np.uint64), ("counts", np.int64), ("kinds", np.uint8)))
        order = np.argsort(keys)
        at = find(keys[order], words.hashes)
        has = at >= 0
        seen = np.where(has, counts[order][at] if len(keys) else 0, 0)
        log = np.log10(np.maximum(seen, 1))
        kind = np.where(has, kinds[order][at] if len(keys) else 0, RARE).astype(np.int64)
        owner, n = words.owner(), words.lengths()
        # Each text's classes, with its end after them; a text begins after the end of another.
        line = np.full(len(kind) + texts + 1, END)
        line[np.arange(len(kind)) + owner + 1] = kind
        pair = line[:-1] * KINDS + line[1:]
        where = np.repeat(np.arange(texts), n + 1)
        pairs, times = np.unique(where * KINDS**2 + pair, return_counts=True)
        edges = np.searchsorted(pairs, np.arange(texts + 1) * KINDS**2)
        packed = np.stack([pairs % KINDS**2, times]).astype(np.uint32)
        total = lambda x: np.bincount(owner, x, texts)
        unseen = np.where(kind == RARE, ~has, 0)
        return pa.Table.from_batches([record_batch(fields, [
            table.column("doc_id").combine_chunks(), table.column("held_out").combine_chunks(), n + 1,
            total(has).astype(np.int64) + (totals.texts > 0), total(np.log10(seen + 1)) + end - (n + 1) * scale,
            total(log * (kind != RARE)) + total(unseen) * unseen_log(totals) + total((kind == RARE) & has) * once_log(totals),
            [packed[:, a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]])])

    return docs.groupBy(chunk_column).cogroup(answers.groupBy("chunk")).applyInArrow(run, fields)


def unseen_log(totals: Totals) -> float:
    """log10 of the share of unseen words in the class of rare ones, by how many words were seen once and twice."""
    return float(np.log10((totals.once + 1) / (totals.once + 2 * totals.twice + 2)))


def once_log(totals: Totals) -> float:
    """log10 of the share of each word seen once in that class."""
    return float(np.log10((2 * totals.twice + 1) / (totals.once + 2 * totals.twice + 2) / max(totals.once, 1)))


def unpack(pairs: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of classes and how often each occurs."""
    return np.frombuffer(pairs, np.uint32).reshape(2, -1)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score doc_id, text and held_out rows with a model of those not held out.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that training has),
    train_tokens, base_score (log10 probability by add-one word counts), score (by the class model)
    and perplexity (its inverse probability per token).  Both models spread their probability over
    the known words and one unknown.  Null texts count as empty: a single end.
    """
    spark = docs.sparkSession
    rows, buckets = in_chunks(docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out")), "text")
    training = docs.where(~F.coalesce("held_out", F.lit(False))).select("text")
    vocabulary = stored(count_words(training, buckets), "words")
    totals, frequent = vocabulary_totals(vocabulary, training.count())
    frequent = np.sort(frequent)
    vocabulary = cluster(stored(context_counts(training, vocabulary, frequent, buckets), "word-contexts"), frequent)
    found = stored(describe(rows, "__chunk", look_up(rows, "__chunk", vocabulary, buckets), totals), "word-scores")

    def add(batches):
        total = np.zeros(KINDS**2)
        for batch in batches:
            for pairs in batch.column("pairs").to_pylist():
                at, n = unpack(pairs)
                total[at] += n
        yield record_batch("pair int,n double", [np.arange(len(total)), total])

    counts = np.zeros(KINDS**2)
    for r in found.where(~F.col("held_out")).select("pairs").mapInArrow(add, "pair int, n double").groupBy("pair").agg(F.sum("n").alias("n")).collect():
        counts[r.pair] = r.n
    counts = counts.reshape(KINDS, KINDS)
    sizes = counts.sum(0)
    share = (sizes + 1) / (sizes.sum() + KINDS)
    follow = np.log10((counts + SMOOTHING * share) / (counts.sum(1, keepdims=True) + SMOOTHING))
    # The words of a class share its probability by their counts; RARE and END have theirs already.
    within = np.log10(np.maximum(sizes, 1))
    within[[RARE, END]] = 0
    table = (follow - within).reshape(-1)
    shared = spark.sparkContext.broadcast((table, totals.words))
    fields = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_tokens bigint, n_known bigint, "
              "train_tokens bigint, base_score double, score double, perplexity double")

    def score(batches):
        table, train_tokens = shared.value
        for batch in batches:
            logs = np.array([table[at] @ n for at, n in map(unpack, batch.column("pairs").to_pylist())])
            logs = logs + batch.column("words").to_numpy()
            yield record_batch(fields, [*(batch.column(x) for x in ("doc_id", "held_out", "n_tokens", "n_known")),
                                        np.full(len(logs), train_tokens), batch.column("base"), logs,
                                        10 ** (-logs / batch.column("n_tokens").to_numpy())])

    return found.mapInArrow(score, fields)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class model's score of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    return score_texts(docs.select("doc_id", "text", held_out(7, 2).alias("held_out")))
