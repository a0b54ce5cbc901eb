"""Benchmark questions in documents, re-parameterised ones included.

Numbers, names and units become typed placeholders, so a question that was given other values keeps
its template.  Windows of template words are joined by hash with those of the benchmark.  Where a
document holds most of an item's windows, the values in its slots must answer those of the item one
to one; otherwise only the wording is alike.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import with_text_columns
from quarry.llm.wordhash import Words, byte_set, words_of
from quarry.session import table_path

WINDOW = 5
SHARE = 0.8
#: Windows with fewer words that are no placeholders are too common to say anything.
LITERALS = 3
#: Benchmark text that is indexed at once; a larger benchmark takes several passes over the documents.
INDEX_BYTES = 16 << 20
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg t gram grams kilogram kilograms ton tons pound pounds ounce "
    "ounces ml cl l liter liters litre litres gallon gallons ms s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degree degrees volt volts watt watts"
)
APART = ~byte_set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")
APART[128:] = False
_STOPS = byte_set(b".!?:\n")
_NUMBER, _NAME, _UNIT = np.uint64(11), np.uint64(12), np.uint64(13)
_UNIT_HASHES = np.sort(words_of([UNITS.encode()], separators=APART).hashes)


def template_words(texts: list[bytes]) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words with placeholders for hashes, the hashes of the original words, which are placeholders, and which may be.

    A word that begins with a digit is a number, a unit word after a number is a unit, and a word
    with a capital that does not begin a sentence is a name.  One that begins a sentence may be a name.
    """
    words = words_of(texts, lower=True, separators=APART)
    values = words.hashes
    if not len(values):
        return words, values, np.zeros(0, bool), np.zeros(0, bool)
    first, second = words.data[words.start], words.data[np.minimum(words.start + 1, len(words.data) - 1)]
    number = (first >= 48) & (first <= 57)
    capital = (first >= 65) & (first <= 90) | (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    stops = np.concatenate([[0], np.cumsum(_STOPS[words.data])])
    inner = np.zeros(len(values), bool)
    inner[1:] = stops[words.start[1:]] == stops[words.end[:-1]]
    unit = np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(_UNIT_HASHES, values[1:]), len(_UNIT_HASHES) - 1)
    unit[1:] = number[:-1] & inner[1:] & (_UNIT_HASHES[at] == values[1:])
    name = capital & inner
    words.hashes = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], values)
    return words, values, number | unit | name, capital & ~inner


@dataclass
class Index:
    """The benchmark's windows in order of their hashes: item and position of each; the items' slots."""

    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray
    values: np.ndarray
    slots: np.ndarray
    present: np.ndarray


@dataclass
class Exact:
    """Items without a window, by the hash of their first words: for each number of these, hashes in order and items."""

    firsts: dict[int, tuple[np.ndarray, np.ndarray]]
    lengths: np.ndarray
    texts: dict[int, bytes]


def squeezed(words: Words, first: int, last: int) -> bytes:
    """The text from one word to another in lower case and without white space."""
    return b"".join(words.data[words.start[first] : words.end[last]].tobytes().lower().split())


def build_exact(texts: list[bytes], index: Index) -> Exact:
    """The items that have words but no window in the index."""
    words = words_of(texts, lower=True, separators=APART)
    lengths, firsts = words.lengths(), {}
    rest = np.flatnonzero((index.windows == 0) & (lengths > 0))
    for n in np.unique(np.minimum(lengths[rest], WINDOW)):
        own = rest[np.minimum(lengths[rest], WINDOW) == n]
        hashes, at = words.windows(int(n))
        hashes = hashes[np.searchsorted(at, words.offsets[own])]
        order = np.argsort(hashes, kind="stable")
        firsts[int(n)] = hashes[order], own[order]
    return Exact(firsts, lengths, {int(i): squeezed(words, words.offsets[i], words.offsets[i + 1] - 1) for i in rest})


def find_exact(words: Words, values: np.ndarray, exact: Exact, found: list[set[int]]) -> None:
    """Add the items that a text holds literally; those shorter than a window only as sentences or lines of their own."""
    words.hashes = values
    stops = np.concatenate([[0], np.cumsum(_STOPS[words.data])]) if exact.firsts else None
    for n, (known, items) in exact.firsts.items():
        hashes, at = words.windows(n)
        low, high = np.searchsorted(known, hashes), np.searchsorted(known, hashes, side="right")
        hit = high > low
        if n < WINDOW:
            before = np.concatenate([[0], words.end])[at]
            after = np.append(words.start, len(words.data))[at + n]
            hit &= (at == 0) | (stops[before] < stops[words.start[at]])
            hit &= stops[words.end[at + n - 1]] < stops[after]
        owner = np.searchsorted(words.offsets, at[hit], side="right") - 1
        for first, text, a, b in zip(at[hit], owner, low[hit], high[hit], strict=True):
            for i in items[a:b].tolist():
                last = first + exact.lengths[i] - 1
                if i not in found[text] and last < words.offsets[text + 1] and squeezed(words, first, last) == exact.texts[i]:
                    found[text].add(i)


def build_index(texts: list[bytes], names: bool = False) -> Index:
    """Index the windows of benchmark items; an item may also begin within a sentence of the document.

    With `names`, every word with a capital that begins a sentence is a name as well.
    """
    found = []
    for before in (b"", b"x "):
        words, values, slots, starts = template_words([before + x for x in texts])
        literal = np.concatenate([[0], np.cumsum(~slots)])
        if names:
            words.hashes, slots = np.where(starts, _NAME, words.hashes), slots | starts
        hashes, at = words.windows(WINDOW)
        item = words.owner()[at]
        shift = len(before) // 2
        at_item = at - words.offsets[item] - shift
        keep = (literal[at + WINDOW] - literal[at] >= LITERALS) & (at_item >= 0)
        found.append((hashes[keep], item[keep], at_item[keep]))
        if not before:
            own = words, values, slots
    hashes, item, at = (np.concatenate(x) for x in zip(*found, strict=True))
    order = np.lexsort((at, item, hashes))
    hashes, item, at = hashes[order], item[order], at[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1]) | (at[1:] != at[:-1])
    hashes, item, at = hashes[new], item[new], at[new]
    windows = np.zeros(len(texts), np.int64)
    pairs = np.unique(np.stack([item, at]), axis=1) if len(item) else np.zeros((2, 0), np.int64)
    np.add.at(windows, pairs[0], 1)
    words, values, slots = own
    present = np.zeros(1 << 16, bool)
    present[(hashes >> np.uint64(48)).astype(np.int64)] = True
    return Index(hashes, item, at, windows, words.offsets, values, slots, present)


def one_to_one(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether equal values of a stand beside equal values of b, and the other way round."""
    pairs = len(np.unique(np.stack([a, b]), axis=1).T)
    return pairs == len(np.unique(a)) == len(np.unique(b))


def find_items(texts: list[bytes], index: Index, named: Index, exact: Exact) -> list[list[int]]:
    """The positions of the benchmark items that each text holds; `named` is the index with names that begin a sentence."""
    found: list[set[int]] = [set() for _ in texts]
    words, values, _, starts = template_words(texts)
    find_copies(words, values, index, found)
    words.hashes = np.where(starts, _NAME, words.hashes)
    find_copies(words, values, named, found)
    find_exact(words, values, exact, found)
    return [sorted(x) for x in found]


def find_copies(words: Words, values: np.ndarray, index: Index, found: list[set[int]]) -> None:
    """Add to each text's items those of which it has most windows, with slots that agree."""
    hashes, at = words.windows(WINDOW)
    near = index.present[(hashes >> np.uint64(48)).astype(np.int64)]
    hashes, at = hashes[near], at[near]
    low, high = np.searchsorted(index.hashes, hashes), np.searchsorted(index.hashes, hashes, side="right")
    times = high - low
    if not times.sum():
        return
    position = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    here, item, there = np.repeat(at, times), index.item[position], index.at[position]
    text = words.owner()[here]
    # Words that a copy has in the same places as the item lie at one distance from it.
    order = np.lexsort((here, here - there, item, text))
    here, item, there, text = here[order], item[order], there[order], text[order]
    edges = changes(text, item, here - there)
    size = np.repeat(np.diff(edges), np.diff(edges))
    check_copies(edges, here, item, there, text, values, index, found)
    # A copy with more or fewer words in between has several distances.  Where an item repeats a window,
    # the place counts that most others agree with.
    order = np.lexsort((there, -size, here, item, text))
    order = order[changes(text[order], item[order], here[order])[:-1]]
    here, item, there, text = here[order], item[order], there[order], text[order]
    again = np.zeros(len(order), np.int64)
    again[1:] = np.cumsum(there[1:] <= there[:-1])
    check_copies(changes(text, item, again), here, item, there, text, values, index, found)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it in any column, and the number of rows."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([x[1:] != x[:-1] for x in columns], axis=0)
    return np.append(np.flatnonzero(new), len(new))


def check_copies(edges: np.ndarray, here: np.ndarray, item: np.ndarray, there: np.ndarray, text: np.ndarray,
                 values: np.ndarray, index: Index, found: list[set[int]]) -> None:
    """Add the items whose copies, the rows between two edges, have enough windows and slots that agree."""
    enough = np.diff(edges) >= SHARE * index.windows[item[edges[:-1]]]
    for a, b in zip(edges[:-1][enough], edges[1:][enough], strict=True):
        i = item[a]
        spread = np.arange(WINDOW)
        own = (here[a:b, None] + spread).ravel()
        theirs = (index.offsets[i] + there[a:b, None] + spread).ravel()
        slot = index.slots[theirs]
        if not slot.any() or one_to_one(values[own[slot]], index.values[theirs[slot]]):
            found[text[a]].add(int(i))


def find_contamination(docs: DataFrame, benchmark: DataFrame, column: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """docs with benchmark_items (the ids of the items that a text holds, in order) and contaminated.

    An item counts as held where one place has at least 80 % of its five-word template windows and
    the slots agree.  Items made mostly of slots count where they stand literally, and those with
    fewer than five words where they also are a sentence or line of their own.  Null texts and items
    count as empty.  Columns of those names in docs are replaced.
    """
    items = benchmark.select(F.col(item_id).cast("bigint").alias("id"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / INDEX_BYTES))
    result = docs.drop("benchmark_items", "contaminated")
    parts = []
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(passes)) == k).orderBy("id", "text").collect()
        encoded = [r.text.encode("utf-8", "replace") for r in rows]
        index = build_index(encoded)
        shared = docs.sparkSession.sparkContext.broadcast(
            ([r.id for r in rows], index, build_index(encoded, names=True), build_exact(encoded, index)))

        def prepare(shared=shared):
            ids, *indexes = shared.value
            return lambda texts: [[[ids[i] for i in x] for x in find_items(texts, *indexes)]]

        parts.append(f"__items{k}")
        result = with_text_columns(result, column, f"{parts[-1]} array<bigint>", prepare)
    return (result.withColumn("benchmark_items", F.array_sort(F.array_distinct(F.concat(*parts)))).drop(*parts)
            .withColumn("contaminated", F.size("benchmark_items") > 0))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the benchmark items that it holds."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return (find_contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
            .select("doc_id", "contaminated", "benchmark_items"))
