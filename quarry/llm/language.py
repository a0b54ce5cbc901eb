"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to two bytes deep.  A byte that a context has not seen
costs its escape probability and is then coded by the next shorter context, without the bytes that
the longer one would have coded.  The trees are frozen after training, so the code length of every
(context, byte) is worked out once and a text's length is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import map_texts, with_text_columns
from quarry.llm.wordhash import BLOCK
from quarry.session import table_path

UNKNOWN = "und"
SYMBOLS = 128


def symbol_table() -> np.ndarray:
    """Bytes as 128 symbols: one for white space and controls, one for digits, letters in lower case,
    other ASCII marks, the 64 continuation bytes, and four groups of lead bytes."""
    table = np.zeros(256, np.int32)
    marks = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[48:58] = 1
    table[97:123] = table[65:91] = np.arange(2, 28)
    table[marks] = np.arange(28, 28 + len(marks))
    table[128:192] = np.arange(60, 124)
    table[192:196], table[196:208], table[208:224], table[224:] = 124, 125, 126, 127
    return table


_TABLE = symbol_table()


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, a code of itself and the two before it (two spaces stand before a text); where texts begin."""
    data = np.frombuffer(b"".join(b"  " + x for x in texts), np.uint8)
    symbols = _TABLE[data]
    codes = symbols.copy()
    codes[1:] += symbols[:-1] << 7
    codes[2:] += symbols[:-2] << 14
    return codes, np.cumsum([0, *(len(x) + 2 for x in texts)])


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Natural-log probabilities of each symbol after each two, from counts of shape (128, 128, 128).

    The escape probability of a context that saw t different symbols n times is t / (n + t).
    """
    below = np.full((1, SYMBOLS), 1.0 / SYMBOLS)
    for seen in (counts.sum((0, 1))[None], counts.sum(0), counts.reshape(-1, SYMBOLS)):
        below = np.tile(below, (len(seen) // len(below), 1))
        total, kinds = seen.sum(1, keepdims=True), (seen > 0).sum(1, keepdims=True)
        rest = np.where(seen > 0, 0, below)
        left = rest.sum(1, keepdims=True)
        full = left <= 0
        weight = np.where(total == 0, 1.0, np.where(full, 0, kinds / np.maximum(total + kinds, 1)))
        below = (np.where(full, seen / np.maximum(total, 1), seen / np.maximum(total + kinds, 1))
                 + weight * rest / np.where(full, 1, left))
    return np.log(below).astype(np.float32).reshape(-1)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """The frozen table of each language in docs; rows without text or language teach nothing.

    The context counts are summed in Spark.  What reaches this process has at most 2**21 rows per
    language, however large docs is.
    """

    def count(parts):
        totals: dict[str, np.ndarray] = {}
        for batch, texts in parts:
            names = np.array(batch.column("lang").to_pylist())
            for name in np.unique(names):
                codes, _ = contexts([texts[i] for i in np.flatnonzero(names == name)])
                total = totals.setdefault(str(name), np.zeros(SYMBOLS**3, np.int64))
                for low in range(0, len(codes), BLOCK):
                    at, n = np.unique(codes[low : low + BLOCK], return_counts=True)
                    total[at] += n
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield [name] * len(at), at, total[at]

    known = docs.select(docs[text].alias("text"), docs[lang].alias("lang")).dropna()
    rows = (map_texts(known, "text", "lang string, code bigint, n bigint", count)
            .groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas())
    tables = {}
    for name, part in rows.groupby("lang"):
        counts = np.zeros(SYMBOLS**3)
        counts[part.code] = part.n
        tables[name] = code_lengths(counts.reshape((SYMBOLS,) * 3))
    return tables


def has_letter(text: bytes) -> bool:
    """Whether a text holds a letter of any script."""
    return text.upper() != text.lower() or any(map(str.isalpha, text.decode("utf-8", "replace")))


def scorer(tables: dict[str, np.ndarray]) -> Callable[[list[bytes]], tuple[list[str], list[float]]]:
    """A function from texts to the likeliest language of each and its share of the probability."""
    names = sorted(tables)

    def compute(texts):
        if not texts or not names:
            return [None if has_letter(x) else UNKNOWN for x in texts], [0.0] * len(texts)
        codes, begins = contexts(texts)
        logs = np.stack([np.add.reduceat(tables[x].take(codes), begins[:-1], dtype=np.float64) for x in names])
        best = logs.argmax(0)
        share = 1 / np.exp(logs - logs.max(0)).sum(0)
        letters = [has_letter(x) for x in texts]
        return ([names[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)],
                np.where(letters, share, 0.0))

    return compute


def predict(docs: DataFrame, tables: dict[str, np.ndarray], column: str = "text") -> DataFrame:
    """docs with lang_pred and score, the probability of that language among those learned.

    A null text, or one without any letter, is 'und' with score 0.  If no language was learned,
    lang_pred is null for the others.  Columns of those names in docs are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    return with_text_columns(docs, column, "lang_pred string, score double", lambda: scorer(shared.value))


def held_out(divisor: int, remainder: int) -> Column:
    """Documents kept out of training: those whose id's checksum leaves this remainder (a null id never does)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    kept_out = held_out(4, 2)
    tables = learn(docs.where(~kept_out))
    return (predict(docs.select("doc_id", "text", kept_out.alias("held_out")), tables)
            .select("doc_id", "held_out", "lang_pred", "score"))
