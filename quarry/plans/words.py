"""Word count jobs over ``word_lines``: '#'-separated counts, hash-sharded and routed outputs.

Tokens follow Java's split rule: an empty line is one empty token, a line of only separators
none, trailing empty tokens are dropped, leading and inner empty tokens count.  Tokens are exact
text (case, white space and Unicode form all matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import text_shard
from quarry.functions.text import java_split
from quarry.operators.aggregates import tokenize, word_count
from quarry.operators.layout import routed_word_count
from quarry.operators.ranking import top_k
from quarry.session import new_location
from quarry.sinks.text import read_sharded_lines, write_sharded_lines
from quarry.sources.tables import read_lines, read_table

# Shared DuckDB view for the reference SQL below.
WORD_TOKENS_CTE = r"""
WITH tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, '#+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, '#+$', ''), '#') END) AS word
  FROM word_lines
)
"""

SPACE_TOKENS_CTE = r"""
WITH tokens AS (
  SELECT unnest(CASE WHEN line = '' THEN ['']
                     WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS word
  FROM word_lines
)
"""


def _words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "word_lines")


def _parse_count_lines(back: DataFrame) -> DataFrame:
    pattern = r"(?s)^(.*)\t([0-9]+)\z"
    return back.select(F.regexp_extract("value", pattern, 1).alias("word"),
                       F.regexp_extract("value", pattern, 2).cast("bigint").alias("count"),
                       "shard")


def sharded_word_count(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """``(word, count, shard)`` with the shard from Hadoop's ``Text`` hash modulo ``n``."""
    counts = word_count(_words(spark, data_dir), "#")
    return counts.withColumn("shard", text_shard("word", n))


# Hadoop's Text hash in DuckDB: h = 31*h + signed byte over UTF-8, seed 1, modulo 2^32.
WORD_COUNT_JOB_SQL = WORD_TOKENS_CTE + """
, counts AS (SELECT word, count(*) AS c, hex(encode(word)) AS hx FROM tokens GROUP BY word)
SELECT word, CAST(c AS BIGINT) AS count,
       CAST((list_reduce(
                list_transform(range(0, length(hx) // 2),
                               lambda i: CAST(('0x' || substr(hx, 2 * i + 1, 2)) AS BIGINT)),
                lambda acc, b: (31 * acc + CASE WHEN b >= 128 THEN b - 256 ELSE b END) & 4294967295,
                CAST(1 AS BIGINT)) & 2147483647) % 3 AS INTEGER) AS shard
FROM counts
"""


def word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """'#' word count written as 3 hash-sharded text outputs (``word<TAB>count``, sorted by the
    word's bytes in each shard), replacing any earlier output; read back."""
    out = output or new_location(spark, "word-count")
    counts = sharded_word_count(spark, data_dir, 3)
    line = F.concat_ws("\t", "word", F.col("count").cast("string"))
    write_sharded_lines(counts, out, "shard", [F.col("word")], line, mode="overwrite")
    return _parse_count_lines(read_sharded_lines(spark, out))


def word_count_space_separated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies with a single space as the separator."""
    return word_count(_words(spark, data_dir), " ")


WORD_COUNT_SPACE_SEPARATED_SQL = SPACE_TOKENS_CTE + """
SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY word
"""


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty '#' words (ties: word ascending)."""
    counts = word_count(_words(spark, data_dir), "#").where(F.col("word") != "")
    best = top_k(counts, [F.desc("count"), F.asc("word")], k)
    return best.select(F.col("rank").cast("int"), "word", "count")


TOP_WORDS_SQL = WORD_TOKENS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word) AS INTEGER) AS rank, word,
       CAST(count(*) AS BIGINT) AS count
FROM tokens WHERE word <> '' GROUP BY word ORDER BY count(*) DESC, word LIMIT 20
"""


def word_count_shard_balance(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Load of each word-count shard: distinct words, tokens and the heaviest word."""
    counts = sharded_word_count(spark, data_dir, n)
    heaviest = F.min(F.struct((-F.col("count")).alias("neg"), F.col("word")))
    per_shard = counts.groupBy("shard").agg(
        F.count(F.lit(1)).alias("words"), F.sum("count").alias("tokens"), heaviest.alias("__top"))
    spine = read_spine(spark, n)
    joined = spine.join(per_shard, "shard", "left")
    return joined.select(
        F.col("shard").cast("int"), F.coalesce("words", F.lit(0)).cast("bigint").alias("words"),
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.col("__top.word").alias("top_word"), (-F.col("__top.neg")).cast("bigint").alias("top_count"))


def read_spine(spark: SparkSession, n: int) -> DataFrame:
    """Shard numbers ``0..n-1`` as a one-column frame."""
    return spark.range(n).select(F.col("id").cast("int").alias("shard"))


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct '#' tokens."""
    tokens = tokenize(_words(spark, data_dir), "#")
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("approx_words"))


def _routed(spark: SparkSession, data_dir: str, unrouted: str) -> DataFrame:
    lines = read_lines(spark, data_dir, "routed_lines") if unrouted == "fail" else _words(spark, data_dir)
    return routed_word_count(lines, read_table(spark, data_dir, "word_routes"),
                             " ", unrouted)


def _write_routed(spark: SparkSession, routed: DataFrame, out: str) -> DataFrame:
    line = F.concat_ws("\t", "word", F.col("count").cast("string"))
    write_sharded_lines(routed, out, "shard", [F.col("word")], line)
    return _parse_count_lines(read_sharded_lines(spark, out))


def routed_word_count_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Space-separated word count sent to the shard each word's route names (4 outputs).

    A token without a route fails the job before any output is committed.
    """
    out = output or new_location(spark, "routed-word-count")
    return _write_routed(spark, _routed(spark, data_dir, "fail"), out)


def routed_word_count_spill(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Routed word count where unrouted words go to one extra shard (largest route + 1)."""
    out = output or new_location(spark, "routed-word-spill")
    routed = _routed(spark, data_dir, "spill")
    return _write_routed(spark, routed, out)


ROUTED_WORD_COUNT_SPILL_SQL = SPACE_TOKENS_CTE + """
, c AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT c.word, CAST(c.n AS BIGINT) AS count,
       CAST(coalesce(r.shard, (SELECT max(shard) + 1 FROM word_routes)) AS INTEGER) AS shard
FROM c LEFT JOIN word_routes r ON c.word = r.word
"""

WORD_COUNT_SHARD_BALANCE_SQL = WORD_TOKENS_CTE + """
, wc AS (
  SELECT word, count(*) AS count, hex(encode(word)) AS hx FROM tokens GROUP BY word
), sharded AS (
  SELECT word, count,
         (list_reduce(list_transform(range(0, length(hx) // 2),
                                     lambda i: CAST(('0x' || substr(hx, 2 * i + 1, 2)) AS BIGINT)),
                      lambda acc, b: (31 * acc + CASE WHEN b >= 128 THEN b - 256 ELSE b END) & 4294967295,
                      CAST(1 AS BIGINT)) & 2147483647) % 3 AS shard
  FROM wc
), spine AS (SELECT unnest(range(0, 3)) AS shard),
agg AS (SELECT shard, count(*) AS words, sum(count) AS tokens,
               (min(struct_pack(n := -count, w := word))).w AS top_word, max(count) AS top_count
        FROM sharded GROUP BY shard)
SELECT CAST(s.shard AS INTEGER) AS shard, CAST(coalesce(a.words, 0) AS BIGINT) AS words,
       CAST(coalesce(a.tokens, 0) AS BIGINT) AS tokens, a.top_word, CAST(a.top_count AS BIGINT) AS top_count
FROM spine s LEFT JOIN agg a ON s.shard = a.shard
"""


def word_inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each '#'-separated word, the files that hold it, how often, and the first line with it."""
    tokens = _words(spark, data_dir).select(F.explode(java_split("line", "#")).alias("word"), "src_file", "byte_offset")
    held = tokens.where(F.col("word") != "").groupBy("word", "src_file").agg(
        F.count(F.lit(1)).alias("count"), F.min("byte_offset").alias("first_offset"))
    return held.join(held.groupBy("word").agg(F.count(F.lit(1)).alias("files")), "word")


WORD_INVERTED_INDEX_SQL = r"""
WITH t AS (SELECT src_file, byte_offset, unnest(string_split(line, '#')) AS word FROM word_lines),
h AS (SELECT word, src_file, count(*) AS n, min(byte_offset) AS o FROM t WHERE word <> '' GROUP BY ALL)
SELECT word, src_file, CAST(n AS BIGINT) AS count, o AS first_offset,
       CAST(count(*) OVER (PARTITION BY word) AS BIGINT) AS files
FROM h
"""
