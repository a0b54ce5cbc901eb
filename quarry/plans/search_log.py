"""Jobs over the raw search log: cleaning, typed events, per-user and per-day reports.

Every job reads ``search_log`` from a dataset directory.  A clean line has exactly 6 fields
under Java's split rule (trailing empty fields dropped); field 2 is the user id and field 3 the
query.  The log day is the ``YYYYMMDD`` directory of the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import text_shard
from quarry.functions.text import code_points, digits_int, field, unicode_terms
from quarry.functions.time import search_time
from quarry.operators.aggregates import merge_partial_aggregates as merge_partial_aggregates_op
from quarry.operators.aggregates import share_of_total
from quarry.operators.cleaning import count_malformed, observed_clean
from quarry.operators.parsing import SEARCH_DAY_PATTERN, clean_searches, search_fields, typed_searches
from quarry.operators.ranking import top_k, top_n_per_group
from quarry.operators.sessions import join_days, sessions_by_day, steps
from quarry.operators.sketches import frequent_items
from quarry.session import new_location
from quarry.sinks.tables import rewrite_splittable
from quarry.sinks.text import read_lines_back, read_sharded_lines, write_lines, write_sharded_lines
from quarry.sources.tables import read_lines

# Shared DuckDB views for the reference SQL below: fields split the Java way.
SEARCH_CLEAN_CTE = r"""
WITH split AS (
  SELECT src_file, byte_offset, line,
         regexp_extract(src_file, '(?:^|/)(\d{8})/', 1) AS day,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM search_log
), clean AS (
  SELECT src_file, byte_offset, line, day, f[1] AS event_text, f[2] AS user_id, f[3] AS query,
         f[4] AS rank_text, f[5] AS click_text, f[6] AS url
  FROM split WHERE len(f) = 6
)
"""


def _search(spark: SparkSession, data_dir: str, table: str = "search_log") -> DataFrame:
    return read_lines(spark, data_dir, table)


# ------------------------------------------------------------------ cleaning

def search_log_malformed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines the cleaning job rejects (not exactly 6 fields) and lines it keeps."""
    return count_malformed(_search(spark, data_dir))


SEARCH_LOG_MALFORMED_COUNT_SQL = SEARCH_CLEAN_CTE + """
SELECT CAST(count(*) FILTER (WHERE len(f) <> 6) AS BIGINT) AS malformed,
       CAST(count(*) FILTER (WHERE len(f) = 6) AS BIGINT) AS clean
FROM split
"""


def search_log_cleaning_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Map-only cleaning: write the 6-field lines unchanged as text and report the rejected count.

    The count is observed in the same pass that writes the lines and stored beside the output
    as ``_counters`` (one JSON row).  The job fails if the output already exists.
    """
    out = output or new_location(spark, "search-clean")
    clean, obs = observed_clean(_search(spark, data_dir))
    write_lines(clean, f"{out}/lines")
    counters = obs.get
    spark.createDataFrame([(int(counters["input"]), int(counters["rejected"]))],
                          "input_lines bigint, rejected_lines bigint") \
        .coalesce(1).write.mode("errorifexists").json(f"{out}/_counters")
    return read_lines_back(spark, f"{out}/lines").select(F.col("value").alias("line"))


SEARCH_LOG_CLEANING_JOB_SQL = SEARCH_CLEAN_CTE + "SELECT line FROM clean"


def search_log_typed(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Typed search events of the clean lines, written as the cleaned-layer Parquet table."""
    out = output or new_location(spark, "search-typed")
    typed = typed_searches(_search(spark, data_dir)).select(
        "src_file", "byte_offset", "event_time", "user_id", "query", "result_rank",
        "click_order", "url", "late")
    typed.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# ------------------------------------------------------------------ per user

def searches_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(user_id, searches)`` over clean lines; partial aggregation absorbs the hot user."""
    clean = clean_searches(_search(spark, data_dir))
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("searches"))


def searches_per_user_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean searches per user written as 5 hash-sharded text outputs, read back.

    The shard is Hadoop's ``Text`` hash of the user id modulo 5; lines are
    ``user_id<TAB>searches`` sorted by user id within a shard.  Fails if the output exists.
    """
    out = output or new_location(spark, "searches-per-user")
    counts = searches_per_user(spark, data_dir).withColumn("shard", text_shard("user_id", 5))
    line = F.concat_ws("\t", "user_id", F.col("searches").cast("string"))
    write_sharded_lines(counts, out, "shard", [F.col("user_id")], line)
    back = read_sharded_lines(spark, out)
    parts = [F.regexp_extract("value", r"(?s)^(.*)\t([0-9]+)\z", i) for i in (1, 2)]
    return back.select(parts[0].alias("user_id"), parts[1].cast("bigint").alias("searches"), "shard")


def searches_per_user_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines counted by their second tab field, without cleaning.

    A line with fewer than 2 fields fails the job (the field lookup has nothing to return).
    """
    lines = search_fields(_search(spark, data_dir, "search_feed"))
    user = F.when(F.col("n_fields") >= 2, field(F.col("fields"), 2)).otherwise(F.raise_error(
        F.concat(F.lit("search line without a second field in "), F.col("src_file"),
                 F.lit(" at offset "), F.col("byte_offset").cast("string"))).cast("string"))
    return lines.select(user.alias("user_id")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("lines"))


def search_user_skew_report(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` users with the most clean searches and their share of all clean searches."""
    counts = searches_per_user(spark, data_dir)
    best = top_k(counts, [F.desc("searches"), F.asc("user_id")], k)
    return share_of_total(best, "searches", total=counts).select(
        F.col("rank").cast("int"), "user_id", "searches", "share")


SEARCH_USER_SKEW_REPORT_SQL = SEARCH_CLEAN_CTE + """
, counts AS (SELECT user_id, count(*) AS searches FROM clean GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY searches DESC, user_id) AS INTEGER) AS rank, user_id,
       CAST(searches AS BIGINT) AS searches, searches / (SELECT sum(searches) FROM counts) AS share
FROM counts ORDER BY searches DESC, user_id LIMIT 20
"""


def user_first_last_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the first and last timed clean search (by time, file, offset) and the count.

    A reduce-side "first/last of a sorted group" done as two ``min``/``max`` aggregates over a
    struct, so the group is never sorted or held in one task.
    """
    typed = typed_searches(_search(spark, data_dir)).where(F.col("event_time").isNotNull())
    key = F.struct("event_time", "src_file", "byte_offset", "query")
    agg = typed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("searches"), F.min(key).alias("__first"), F.max(key).alias("__last"))
    return agg.select("user_id", "searches",
                      F.col("__first.event_time").alias("first_time"),
                      F.col("__first.query").alias("first_query"),
                      F.col("__last.event_time").alias("last_time"),
                      F.col("__last.query").alias("last_query"))


def merge_partial_aggregates(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Per-user searches and average query length merged from stored per-file partials.

    Partials ``(src_file, user_id, n, chars)`` are written once; the merge reads only the
    partials.  Sums and counts merge for any grouping of files; the average is derived last.
    """
    out = output or new_location(spark, "search-partials")
    clean = clean_searches(_search(spark, data_dir))
    partials = clean.groupBy("src_file", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(code_points("query")).cast("bigint").alias("chars"))
    partials.write.mode("overwrite").parquet(out)
    return merge_partials(spark.read.parquet(out))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge ``(user_id, n, chars)`` partial summaries into per-user totals and the average."""
    named = partials.select("user_id", F.col("n").alias("searches"), F.col("chars").alias("query_chars"))
    merged = merge_partial_aggregates_op(named, ["user_id"], ["searches", "query_chars"],
                                         ratio=("avg_query_chars", "query_chars", "searches"))
    return merged.select("user_id", F.col("searches").cast("bigint"), F.col("query_chars").cast("bigint"),
                         "avg_query_chars")


MERGE_PARTIAL_AGGREGATES_SQL = SEARCH_CLEAN_CTE + """
SELECT user_id, CAST(count(*) AS BIGINT) AS searches, CAST(sum(length(query)) AS BIGINT) AS query_chars,
       sum(length(query)) / count(*) AS avg_query_chars
FROM clean GROUP BY user_id
"""


# ------------------------------------------------------------------ per day

def daily_search_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day: lines, clean and malformed lines, distinct users and late lines."""
    lines = search_fields(_search(spark, data_dir))
    clean = F.col("n_fields") == 6
    f = F.col("fields")
    day_date = F.try_to_timestamp(F.col("day"), F.lit("yyyyMMdd")).cast("date")
    event_date = F.to_date(search_time(field(f, 1)))
    late = clean & (event_date < day_date)
    return lines.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(clean).alias("clean_lines"),
        F.count_if(~clean).alias("malformed_lines"),
        F.count_distinct(F.when(clean, field(f, 2))).alias("distinct_users"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_lines"))


DAILY_SEARCH_SUMMARY_SQL = SEARCH_CLEAN_CTE + """
, t AS (
  SELECT day, len(f) = 6 AS is_clean, f[2] AS user_id,
         CASE WHEN len(f) = 6 AND regexp_full_match(f[1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN CAST(try_strptime(f[1], '%Y-%m-%d %H:%M:%S') AS DATE) END AS event_date
  FROM split
)
SELECT day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE is_clean) AS BIGINT) AS clean_lines,
       CAST(count(*) FILTER (WHERE NOT is_clean) AS BIGINT) AS malformed_lines,
       CAST(count(DISTINCT CASE WHEN is_clean THEN user_id END) AS BIGINT) AS distinct_users,
       CAST(count(*) FILTER (WHERE is_clean AND event_date < strptime(day, '%Y%m%d')::DATE) AS BIGINT) AS late_lines
FROM t GROUP BY day
"""


def late_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log day with late lines: how many clean timed lines predate the day, and the max lag."""
    typed = typed_searches(_search(spark, data_dir)).where(F.col("late"))
    return typed.groupBy("day").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(F.datediff("day_date", F.to_date("event_time"))).cast("int").alias("max_lag_days"))


LATE_SEARCH_REPORT_SQL = SEARCH_CLEAN_CTE + """
, t AS (
  SELECT day, CASE WHEN regexp_full_match(event_text, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
              THEN CAST(try_strptime(event_text, '%Y-%m-%d %H:%M:%S') AS DATE) END AS event_date,
         strptime(day, '%Y%m%d')::DATE AS day_date
  FROM clean
)
SELECT day, CAST(count(*) AS BIGINT) AS late_lines,
       CAST(max(date_diff('day', event_date, day_date)) AS INTEGER) AS max_lag_days
FROM t WHERE event_date < day_date GROUP BY day
"""


def top_queries_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-empty queries of each log day (ties: query ascending)."""
    clean = clean_searches(_search(spark, data_dir)).where(F.col("query") != "")
    counts = clean.groupBy("day", "query").agg(F.count(F.lit(1)).alias("searches"))
    best = top_n_per_group(counts, ["day"], [F.desc("searches"), F.asc("query")], k)
    return best.select("day", F.col("rank").cast("int"), "query", "searches")


TOP_QUERIES_PER_DAY_SQL = SEARCH_CLEAN_CTE + """
, counts AS (SELECT day, query, count(*) AS searches FROM clean WHERE query <> '' GROUP BY day, query)
SELECT day, CAST(rank AS INTEGER) AS rank, query, CAST(searches AS BIGINT) AS searches FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY searches DESC, query) AS rank FROM counts)
WHERE rank <= 10
"""


def approx_distinct_users_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users among each day's clean lines."""
    clean = clean_searches(_search(spark, data_dir))
    return clean.groupBy("day").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"))


# ------------------------------------------------------------------ distributions

def click_rank_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean searches per (result rank, click order) and their share of all counted lines."""
    typed = typed_searches(_search(spark, data_dir)).where(
        F.col("result_rank").isNotNull() & F.col("click_order").isNotNull())
    counts = typed.groupBy("result_rank", "click_order").agg(F.count(F.lit(1)).alias("searches"))
    return share_of_total(counts, "searches")


CLICK_RANK_DISTRIBUTION_SQL = SEARCH_CLEAN_CTE + """
, t AS (
  SELECT TRY_CAST(rank_text AS INTEGER) AS result_rank, TRY_CAST(click_text AS INTEGER) AS click_order
  FROM clean WHERE regexp_full_match(rank_text, '[0-9]+') AND regexp_full_match(click_text, '[0-9]+')
), c AS (
  SELECT result_rank, click_order, count(*) AS searches FROM t
  WHERE result_rank IS NOT NULL AND click_order IS NOT NULL GROUP BY ALL
)
SELECT result_rank, click_order, CAST(searches AS BIGINT) AS searches,
       searches / sum(searches) OVER () AS share FROM c
"""


def flat_map_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per white-space separated term of each clean query, numbered from 1."""
    clean = clean_searches(_search(spark, data_dir))
    terms = clean.select("src_file", "byte_offset",
                         F.posexplode(unicode_terms("query")).alias("pos", "term"))
    return terms.select("src_file", "byte_offset", (F.col("pos") + 1).cast("int").alias("term_index"), "term")


def search_log_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Bernoulli sample of the clean lines: each kept independently with ``fraction``.

    A hash of the line's place and the seed decides, so the same lines give the same sample however
    they are partitioned.
    """
    clean = clean_searches(_search(spark, data_dir)).select("src_file", "byte_offset", "line")
    draw = F.pmod(F.xxhash64("src_file", "byte_offset", F.lit(seed)), F.lit(1_000_000_000))
    return clean.where(draw < round(fraction * 1_000_000_000))


# ------------------------------------------------------------------ storage

def splittable_rewrite(spark: SparkSession, data_dir: str, output: str | None = None,
                       codec: str = "zstd") -> DataFrame:
    """Rewrite the raw log as compressed Parquet, which stays splittable by row group, read back."""
    out = output or new_location(spark, "search-rewrite")
    rewrite_splittable(_search(spark, data_dir), out, codec)
    return spark.read.parquet(out)


def approx_query_frequency(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Queries holding at least ``support`` of the clean non-empty queries, with approximate
    counts from one pass of bounded memory."""
    clean = clean_searches(_search(spark, data_dir)).where(F.col("query") != "")
    found = frequent_items(clean, "query", support)
    return found.select(F.col("item").alias("query"), F.col("estimate").alias("approx_searches"))


# Hadoop's Text hash of column `k` in DuckDB: h = 31*h + signed UTF-8 byte, seed 1, mod 2^32.
DUCKDB_TEXT_HASH = """list_reduce(
    list_transform(range(0, length(hex(encode(k))) // 2),
                   lambda i: CAST(('0x' || substr(hex(encode(k)), 2 * i + 1, 2)) AS BIGINT)),
    lambda acc, b: (31 * acc + CASE WHEN b >= 128 THEN b - 256 ELSE b END) & 4294967295,
    CAST(1 AS BIGINT))"""

SEARCHES_PER_USER_JOB_SQL = SEARCH_CLEAN_CTE + """
, c AS (SELECT user_id AS k, count(*) AS searches FROM clean GROUP BY user_id)
SELECT k AS user_id, CAST(searches AS BIGINT) AS searches,
       CAST((""" + DUCKDB_TEXT_HASH + """ & 2147483647) % 5 AS INTEGER) AS shard
FROM c
"""

SEARCH_TYPED_CTE = SEARCH_CLEAN_CTE + r"""
, typed AS (
  SELECT src_file, byte_offset, user_id, query, url,
         CASE WHEN regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(event_text, '%Y-%m-%d %H:%M:%S') END AS event_time,
         CASE WHEN regexp_full_match(rank_text, '[0-9]+') THEN TRY_CAST(rank_text AS INTEGER) END AS result_rank,
         CASE WHEN regexp_full_match(click_text, '[0-9]+') THEN TRY_CAST(click_text AS INTEGER) END AS click_order,
         strptime(day, '%Y%m%d')::DATE AS day_date
  FROM clean
)
"""

SEARCH_LOG_TYPED_SQL = SEARCH_TYPED_CTE + """
SELECT src_file, byte_offset, event_time, user_id, query, result_rank, click_order, url,
       CAST(event_time AS DATE) < day_date AS late
FROM typed
"""

USER_FIRST_LAST_SEARCH_SQL = SEARCH_TYPED_CTE + """
, k AS (SELECT user_id, struct_pack(t := event_time, f := src_file, o := byte_offset, q := query) AS s
        FROM typed WHERE event_time IS NOT NULL)
SELECT user_id, CAST(count(*) AS BIGINT) AS searches, (min(s)).t AS first_time, (min(s)).q AS first_query,
       (max(s)).t AS last_time, (max(s)).q AS last_query
FROM k GROUP BY user_id
"""

# Unicode white space: the ASCII controls, U+0085 and the separator categories.
FLAT_MAP_QUERY_TERMS_SQL = SEARCH_CLEAN_CTE + r"""
, t AS (
  SELECT src_file, byte_offset,
         list_filter(regexp_split_to_array(query, '[\t\n\x0B\f\r\x{85}\pZ]+'), lambda x: x <> '') AS terms
  FROM clean
)
SELECT src_file, byte_offset, CAST(i AS INTEGER) AS term_index, terms[i] AS term
FROM (SELECT *, unnest(range(1, len(terms) + 1)) AS i FROM t)
"""

SPLITTABLE_REWRITE_SQL = "SELECT src_file, byte_offset, line FROM search_log"


def search_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean timed searches per hour of day over all log days, with distinct users and the
    share of all timed searches, for sizing by time of day."""
    typed = typed_searches(_search(spark, data_dir)).where(F.col("event_time").isNotNull())
    per_hour = typed.groupBy(F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("users"))
    return share_of_total(per_hour, "searches").select(F.col("hour").cast("int"), "searches", "users", "share")


SEARCH_HOURLY_LOAD_SQL = SEARCH_TYPED_CTE + """
, h AS (SELECT CAST(hour(event_time) AS INTEGER) AS hour, count(*) AS searches, count(DISTINCT user_id) AS users
        FROM typed WHERE event_time IS NOT NULL GROUP BY 1)
SELECT hour, CAST(searches AS BIGINT) AS searches, CAST(users AS BIGINT) AS users,
       searches / sum(searches) OVER () AS share FROM h
"""


def query_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query, its clean searches and the share of clicks on the first three results."""
    clean = clean_searches(_search(spark, data_dir)).where(F.col("query") != "")
    top = F.coalesce(digits_int("rank_text").between(1, 3), F.lit(False))
    return clean.groupBy("query").agg(F.count(F.lit(1)).alias("searches"), F.avg(top.cast("int")).alias("top_three_share"))


QUERY_CLICK_THROUGH_SQL = SEARCH_CLEAN_CTE + """
SELECT query, CAST(count(*) AS BIGINT) AS searches,
       avg(CASE WHEN regexp_full_match(rank_text, '[0-9]+') AND TRY_CAST(rank_text AS INTEGER) BETWEEN 1 AND 3 THEN 1.0 ELSE 0.0 END)
         AS top_three_share
FROM clean WHERE query <> '' GROUP BY query
"""


def search_sessions_per_user(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Each user's timed clean searches in sessions that a gap of ``gap_minutes`` or more ends."""
    timed = typed_searches(_search(spark, data_dir)).where(F.col("event_time").isNotNull()).select(
        "user_id", "event_time", "src_file", "byte_offset", "query")
    place = F.struct("event_time", "src_file", "byte_offset", "query")
    ends = [F.min("a").alias("a"), F.max("z").alias("z"), F.sum("searches").alias("searches")]
    cut = sessions_by_day(timed, "user_id", "event_time", ["src_file", "byte_offset"], gap_minutes)
    parts = cut.groupBy("user_id", "day", "part").agg(F.min(place).alias("a"), F.max(place).alias("z"), F.count(F.lit(1)).alias("searches"))
    return join_days(parts, "user_id", "a.event_time", "z.event_time", gap_minutes).groupBy("user_id", "session").agg(*ends).select(
        "user_id", "session", F.col("a.event_time").alias("start_time"), F.col("z.event_time").alias("end_time"),
        "searches", F.col("a.query").alias("first_query"), F.col("z.query").alias("last_query"))


def search_query_refinements(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """How often one query follows another within a user's session, by how many users, and its share of what follows."""
    timed = typed_searches(_search(spark, data_dir)).where(F.col("event_time").isNotNull()).select(
        "user_id", "event_time", "src_file", "byte_offset", "query")
    found = steps(timed, "user_id", "event_time", ["src_file", "byte_offset"], "query", gap_minutes)
    # Each user's steps are counted first, so a frequent pair sends one row per user.
    pairs = (found.groupBy("item", "next_item", "user_id").agg(F.count(F.lit(1)).alias("times"))
             .groupBy("item", "next_item").agg(F.sum("times").alias("times"), F.count(F.lit(1)).alias("users")))
    share = F.col("times") / F.sum("times").over(Window.partitionBy("item"))
    return pairs.select(F.col("item").alias("query"), F.col("next_item").alias("next_query"), "times", "users", share.alias("share"))


SEARCH_TIMED_CTE = SEARCH_CLEAN_CTE + r"""
, timed AS (SELECT *, try_strptime(event_text, '%Y-%m-%d %H:%M:%S') AS moment FROM clean
            WHERE regexp_full_match(event_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(event_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
begun AS (SELECT *, coalesce(moment >= lag(moment) OVER w + INTERVAL 30 MINUTE, true) AS new FROM timed WINDOW w AS (PARTITION BY user_id ORDER BY moment, src_file, byte_offset)),
sessions AS (SELECT *, sum(new::INT) OVER (PARTITION BY user_id ORDER BY moment, src_file, byte_offset) AS session FROM begun)
"""

SEARCH_SESSIONS_PER_USER_SQL = SEARCH_TIMED_CTE + """
SELECT user_id, CAST(session AS BIGINT) AS session, min(moment) AS start_time, max(moment) AS end_time, CAST(count(*) AS BIGINT) AS searches,
       first(query ORDER BY moment, src_file, byte_offset) AS first_query, last(query ORDER BY moment, src_file, byte_offset) AS last_query
FROM sessions GROUP BY user_id, session
"""

SEARCH_QUERY_REFINEMENTS_SQL = SEARCH_TIMED_CTE + """
, s AS (SELECT user_id, query, lead(query) OVER (PARTITION BY user_id, session ORDER BY moment, src_file, byte_offset) AS next_query
        FROM sessions WHERE query <> ''),
p AS (SELECT query, next_query, count(*) AS times, count(DISTINCT user_id) AS users FROM s WHERE query <> next_query GROUP BY ALL)
SELECT query, next_query, CAST(times AS BIGINT) AS times, CAST(users AS BIGINT) AS users, times / sum(times) OVER (PARTITION BY query) AS share FROM p
"""


def trending_queries_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` queries of each log day whose searches rose most against the day before.

    Days without any line on the day before are left out.
    """
    lines = _search(spark, data_dir)
    next_day = F.date_format(F.date_add(F.try_to_timestamp("day", F.lit("yyyyMMdd")).cast("date"), 1), "yyyyMMdd").alias("day")
    days = lines.select(F.regexp_extract("src_file", SEARCH_DAY_PATTERN, 1).alias("day")).distinct().select(next_day)
    counts = clean_searches(lines).where(F.col("query") != "").groupBy("day", "query").agg(F.count(F.lit(1)).alias("searches"))
    before = counts.select(next_day, "query", F.col("searches").alias("previous"))
    rise = (counts.join(before, ["day", "query"], "left").join(days, "day", "left_semi")
            .withColumn("previous", F.coalesce("previous", F.lit(0).cast("bigint")))
            .withColumn("rise", F.col("searches") - F.col("previous")).where("rise > 0"))
    best = top_n_per_group(rise, ["day"], [F.desc("rise"), F.asc("query")], k)
    return best.select("day", F.col("rank").cast("int"), "query", "searches", "previous", "rise")


TRENDING_QUERIES_PER_DAY_SQL = SEARCH_CLEAN_CTE + """
, counts AS (SELECT day, query, count(*) AS n FROM clean WHERE query <> '' GROUP BY ALL),
days AS (SELECT DISTINCT day, strftime(try_strptime(day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d') AS before FROM split),
r AS (SELECT c.day, c.query, c.n, coalesce(p.n, 0) AS p FROM counts c JOIN days d ON d.day = c.day
      LEFT JOIN counts p ON p.day = d.before AND p.query = c.query WHERE d.before IN (SELECT day FROM days))
SELECT day, CAST(rank AS INTEGER) AS rank, query, CAST(n AS BIGINT) AS searches, CAST(p AS BIGINT) AS previous,
       CAST(n - p AS BIGINT) AS rise
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n - p DESC, query) AS rank FROM r WHERE n > p) WHERE rank <= 10
"""
