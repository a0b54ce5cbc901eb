"""Near-duplicate documents by b-bit MinHash.

Documents whose minima agree in a whole band share a bucket.  The sets of a bucket meet its first one
in memory-sized arenas, and then only those that no link connects yet meet each other.  In an arena, the low bits of all minima, packed into a signature, estimate the similarity of
each pair by counting equal bits, and pairs that may be similar enough are confirmed on their full
shingle sets.  Equal sets count as one from the start, so copies cost nothing further.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import map_texts, record_batch, with_text_columns
from quarry.llm.components import components
from quarry.llm.exchange import stored
from quarry.llm.wordhash import mix, words_of
from quarry.session import table_path

SHINGLE = 5
SIMILARITY = 0.8
#: 48 bands of 6 minima miss a pair of similarity 0.8 with a probability of 5 in 10 million.
BANDS, ROWS = 48, 6
LOW_BITS = 4
#: Five standard deviations of the estimate at similarity 0.8.
MARGIN = 0.13
ARENA = 512
_RNG = np.random.default_rng(5)
_FACTORS = (_RNG.integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFTS = _RNG.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)[:, None]
_BAND_FACTORS = _RNG.integers(1, 1 << 63, (BANDS, ROWS), dtype=np.uint64)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The distinct runs of `size` words of each text in lower case, hashed and in order.

    A text with fewer words has them all as its one shingle; one without words has none.
    """
    words = words_of(texts, lower=True)
    hashes, at = words.windows(size)
    edges = np.searchsorted(at, words.offsets)
    sets = []
    for a, b, i, j in zip(edges[:-1], edges[1:], words.offsets[:-1], words.offsets[1:], strict=True):
        whole = np.arange(1, j - i + 1, dtype=np.uint64)
        sets.append(np.unique(hashes[a:b]) if b > a else mix(np.array([(words.hashes[i:j] * mix(whole)).sum()], np.uint64))[: j - i])
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set that is not empty."""
    values, least = shingles.astype(np.uint32)[None], np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for low in range(0, values.shape[1], 2048):
        np.minimum(least, (values[:, low : low + 2048] * _FACTORS + _SHIFTS).min(1), out=least)
    return least


def signature(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, 16 to a 64-bit integer."""
    bits = (least & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint8).reshape(-1, 2)
    return (bits[:, 0] | bits[:, 1] << 4).view(np.uint64)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity of each row of a with each of b, corrected for low bits that agree by chance."""
    equal = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        differ = a[:, None, i] ^ b[None, :, i]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        equal += 16 - np.bitwise_count(differ & np.uint64(0x1111111111111111))
    chance = 2.0**-LOW_BITS
    return (equal / (BANDS * ROWS) - chance) / (1 - chance)


def common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of shingles that each two sets share."""
    if len(sets) == 2:
        n = len(np.intersect1d(*sets, assume_unique=True))
        return np.array([[len(sets[0]), n], [n, len(sets[1])]])
    _, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    shared = counts > 1
    place = (np.cumsum(shared) - 1)[inverse]
    keep = shared[inverse]
    order = np.argsort(place[keep], kind="stable")
    place, owner = place[keep][order], owner[keep][order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(shared.sum()), 1024):
        a, b = np.searchsorted(place, [low, low + 1024])
        table = np.zeros((len(sets), 1024), np.float32)
        table[owner[a:b], place[a:b] - low] = 1
        total += table @ table.T
    return total.astype(np.int64)


def linked(sets: list[np.ndarray], signatures: np.ndarray, similarity: float) -> np.ndarray:
    """For each set, the first one that it is connected with by links of at least the given similarity."""
    near = estimate(signatures, signatures) >= similarity - MARGIN
    np.fill_diagonal(near, False)
    group = np.arange(len(sets))
    some = np.flatnonzero(near.any(1))
    if not len(some):
        return group
    size = np.array([len(sets[i]) for i in some])
    both = common([sets[i] for i in some])
    links = near[np.ix_(some, some)] & (both * 1_000_000 >= round(similarity * 1_000_000) * (size[:, None] + size - both))
    left = np.ones(len(some), bool)
    for i in range(len(some)):
        if left[i]:
            reached = front = np.arange(len(some)) == i
            while front.any():
                left &= ~front
                front = links[front].any(0) & left
                reached = reached | front
            group[some[reached]] = some[i]
    return group


@dataclass
class NearDuplicates:
    """rows: the documents with n_shingles and __set (the key of the set, null if it is empty);
    groups: (id, component) for every set that is linked with another."""

    rows: DataFrame
    groups: DataFrame


def find_groups(docs: DataFrame, column: str, size: int, similarity: float) -> NearDuplicates:
    """Link sets of shingles with at least the given Jaccard similarity and group what is connected."""
    keyed = docs.withColumn("__row", F.xxhash64(*docs.columns))

    def sketch(texts):
        sets = shingle_sets(texts, size)
        keys = [int(mix(mix(x).sum(keepdims=True) + np.uint64(len(x)))[0].view(np.int64)) if len(x) else None for x in sets]
        bands = [mix((minima(x).reshape(BANDS, ROWS) * _BAND_FACTORS).sum(1)).view(np.int64) if len(x) else None for x in sets]
        return [len(x) for x in sets], keys, bands

    rows = stored(with_text_columns(keyed, column, "n_shingles bigint, __set bigint, __bands array<bigint>", lambda: sketch)
                  .drop(column), "sketches")
    bands = (rows.where("__set is not null").groupBy("__set").agg(F.first("__bands").alias("bands"))
             .select(F.col("__set").alias("b"), F.posexplode("bands").alias("band", "value")))
    several = bands.groupBy("band", "value").agg(F.min("b").alias("a"), F.max("b").alias("z")).where("a < z").drop("z")
    # Few bands are shared; these are kept, since all bands together outweigh the texts.
    buckets = stored(bands.join(several, ["band", "value"]), "buckets")
    pairs = stored(buckets.where("a <> b").select("a", "b").distinct(), "candidates")
    chosen = (rows.join(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), F.col("__set") == F.col("id"))
              .groupBy("id").agg(F.min("__row").alias("__row")))

    def fetch(parts):
        for batch, texts in parts:
            sets = shingle_sets(texts, size)
            yield batch.column("id"), [x.tobytes() for x in sets], [signature(minima(x)).tobytes() for x in sets]

    sets = stored(map_texts(keyed.select("__row", F.col(column).alias("text")).join(chosen, "__row"), "text",
                            "id bigint, shingles binary, signature binary", fetch), "sets")
    large = stored(pairs.groupBy("a").agg(F.ceil(F.count("*") / ARENA).cast("int").alias("blocks")).where("blocks > 1"), "large")
    links = confirmed(around_first(pairs, large), sets, similarity)
    groups = components(links)
    if not large.isEmpty():
        # An arena held all of a bucket, unless its first set has several arenas.
        rest = confirmed(across_groups(buckets.join(large.select("a"), "a"), groups), sets, similarity)
        groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(rest))
    return NearDuplicates(rows.drop("__bands"), groups)


def around_first(pairs: DataFrame, large: DataFrame) -> DataFrame:
    """(id, arena): the sets that share a bucket with its first set a, in arenas that each hold a as well."""
    dealt = pairs.join(large, "a", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    arena = F.xxhash64("a", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int")).alias("arena")
    dealt = dealt.select("a", "b", arena)
    return dealt.select(F.col("b").alias("id"), "arena").union(dealt.select("a", "arena").distinct())


def across_groups(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """(id, arena): arenas in which each two sets of a bucket meet that are not in one group yet.

    The sets of a bucket's largest group need not meet each other, so what this adds grows with the
    sets outside that group.
    """
    key = ["band", "value"]
    grouped = (buckets.join(groups, F.col("b") == F.col("id"), "left")
               .select(*key, "b", F.coalesce("component", "b").alias("component")))
    sizes = grouped.groupBy(*key, "component").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy(*key).agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("n")).where("n > most.n")
             .select(*key, F.col("most.component").alias("largest"), F.ceil((F.col("n") - F.col("most.n")) / ARENA).cast("int").alias("others"),
                     F.ceil(F.col("most.n") / ARENA).cast("int").alias("blocks")))
    inside, place = F.col("component") == F.col("largest"), F.xxhash64("b")
    own = F.when(inside, F.col("others") + F.pmod(place, F.col("blocks"))).otherwise(F.pmod(place, F.col("others"))).cast("int")
    last = F.when(inside, F.col("others")).otherwise(F.col("others") + F.col("blocks")) - 1
    return (grouped.join(mixed, key).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), last)))
            .where("own <> other")
            .select(F.col("b").alias("id"), F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")).alias("arena")))


def confirmed(places: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the similar sets of each arena; places has (id, arena)."""
    places = stored(places, "arenas")
    tasks = max(1, places.count() // ARENA)

    def confirm(table: pa.Table) -> pa.Table:
        arena = table.column("arena").to_numpy()
        order = np.argsort(arena, kind="stable")
        ids = table.column("id").to_numpy()
        shingles, signatures = table.column("shingles"), table.column("signature")
        pairs: list[tuple[np.ndarray, np.ndarray]] = [(ids[:0], ids[:0])]
        for part in np.split(order, np.flatnonzero(np.diff(arena[order])) + 1):
            if len(part) > 1:
                group = linked([np.frombuffer(x, np.uint64) for x in shingles.take(part).to_pylist()],
                               np.stack([np.frombuffer(x, np.uint64) for x in signatures.take(part).to_pylist()]), similarity)
                joined = group != np.arange(len(part))
                pairs.append((ids[part[group[joined]]], ids[part[joined]]))
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        return pa.Table.from_batches([record_batch("a bigint,b bigint", [a, b])])

    return (places.join(sets, "id").select("arena", "id", "shingles", "signature", F.pmod("arena", F.lit(tasks)).alias("task"))
            .groupBy("task").applyInArrow(confirm, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", column: str = "text", size: int = SHINGLE,
                    similarity: float = SIMILARITY) -> DataFrame:
    """docs without their texts, with n_shingles, component_id and kept.

    Documents are linked if their sets of `size`-word shingles have at least the given Jaccard
    similarity.  component_id is the smallest id that a document reaches over links, its own
    included; kept marks the documents with that id.  Documents without words are linked with
    nothing.  Repeated rows belong together, and all with the smallest id are kept; null ids come
    last.  Columns of docs with the names of new ones are replaced.
    """
    found = find_groups(docs.drop("n_shingles", "component_id", "kept"), column, size, similarity)
    rows = found.rows.join(found.groups, found.rows["__set"] == found.groups["id"], "left").withColumn(
        "__group", F.coalesce("component", "__set")).drop("id", "component")
    least = rows.where("__group is not null").groupBy("__group").agg(F.min(id_column).alias("component_id"))
    return (rows.join(least, "__group", "left")
            .withColumn("component_id", F.when(F.col("__group").isNull(), F.col(id_column)).otherwise(F.col("component_id")))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))).drop("__group", "__set", "__row"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document, on pairs of words."""
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", "text")
    return near_duplicates(docs, size=2).select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", column: str = "text", size: int = SHINGLE,
                         similarity: float = SIMILARITY) -> DataFrame:
    """docs with one row of each group of near-duplicates: the one with the smallest id.

    Rows without words all stay.  Rows that are equal in every column count as copies as well.
    """
    found = find_groups(docs, column, size, similarity)
    rows = found.rows.join(found.groups, found.rows["__set"] == found.groups["id"], "left")
    first = F.min(F.struct(F.col(id_column), F.col("__row"))).alias("first")
    chosen = rows.where("__set is not null").groupBy(F.coalesce("component", "__set")).agg(first).select("first.__row")
    keyed = docs.withColumn("__row", F.xxhash64(*docs.columns))
    wordless = F.coalesce(F.trim(F.translate(column, "\t\n\x0b\f\r", "     ")), F.lit("")) == ""
    kept = keyed.where(~wordless).join(chosen, "__row").dropDuplicates(["__row"])
    return kept.unionByName(keyed.where(wordless)).drop("__row")
