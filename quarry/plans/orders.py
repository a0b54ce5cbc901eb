"""Jobs over the raw order log: typed orders, the monthly top orders and monthly reports.

A valid order is a 6-field tab line (Java split) whose time matches
``yyyy-MM-dd HH:mm:ss.SSS`` (a day past the month's end clamps to its last day, ``24:00``
rolls over), with a decimal price and a 32-bit integer quantity.  Money is summed as exact
decimals and reported as double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.hashing import string_shard
from quarry.functions.text import decimal_value
from quarry.functions.time import month_label
from quarry.operators.keyed import write_by_two_keys
from quarry.operators.pairs import count_pairs
from quarry.operators.parsing import ORDER_COLUMNS, order_fields, revenue, typed_orders, valid_orders
from quarry.operators.ranking import top_n_per_group
from quarry.operators.sorting import freeze, number_rows
from quarry.session import new_location
from quarry.sinks.text import read_lines_back
from quarry.sources.tables import read_lines

# Shared DuckDB views for the reference SQL below.
ORDER_VALID_CTE = r"""
WITH split AS (
  SELECT src_file, byte_offset, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
  FROM order_log
), parts AS (
  SELECT *, f[1] AS user_id, f[2] AS t, f[3] AS title, f[4] AS price_text, f[5] AS qty_text,
         f[6] AS product_id,
         TRY_CAST(substr(f[2], 1, 4) AS INT) AS y, TRY_CAST(substr(f[2], 6, 2) AS INT) AS mo,
         TRY_CAST(substr(f[2], 9, 2) AS INT) AS d, TRY_CAST(substr(f[2], 12, 2) AS INT) AS h,
         TRY_CAST(substr(f[2], 15, 2) AS INT) AS mi, TRY_CAST(substr(f[2], 18, 2) AS INT) AS s,
         TRY_CAST(substr(f[2], 21, 3) AS INT) AS ms
  FROM split WHERE len(f) = 6
), timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}')
          AND y >= 1 AND mo BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31 AND mi BETWEEN 0 AND 59
          AND s BETWEEN 0 AND 59 AND (h BETWEEN 0 AND 23 OR (h = 24 AND mi = 0 AND s = 0 AND ms = 0))
    THEN CAST(least(make_date(y, mo, 1) + INTERVAL 1 MONTH - INTERVAL 1 DAY,
                    make_date(y, mo, 1) + (d - 1) * INTERVAL 1 DAY) AS TIMESTAMP)
         + h * INTERVAL 1 HOUR + mi * INTERVAL 1 MINUTE + (s * 1000 + ms) * INTERVAL 1 MILLISECOND
    END AS order_time
  FROM parts
), orders AS (
  SELECT src_file, byte_offset, line, user_id, order_time, title, product_id,
         TRY_CAST(trim(price_text, chr(32) || chr(9)) AS DECIMAL(38, 10)) AS price_dec,
         TRY_CAST(trim(price_text, chr(32) || chr(9)) AS DOUBLE) AS unit_price,
         TRY_CAST(qty_text AS INTEGER) AS quantity,
         CAST(year(order_time) AS VARCHAR) || CAST(month(order_time) AS VARCHAR) AS year_month,
         strftime(order_time, '%Y-%m') AS month
  FROM timed
  WHERE order_time IS NOT NULL
    AND regexp_full_match(price_text, '[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t]*')
    AND regexp_full_match(qty_text, '[+-]?[0-9]+') AND TRY_CAST(qty_text AS INTEGER) IS NOT NULL
)
"""


def _orders(spark: SparkSession, data_dir: str, table: str = "order_log") -> DataFrame:
    return read_lines(spark, data_dir, table)


def monthly_top_orders(lines: DataFrame, n: int = 2, on_bad_number: str = "drop") -> DataFrame:
    """The ``n`` largest order totals per (user, unpadded year-month); ties each take a rank.

    ``row_number() <= n`` is planned as a partial ``WindowGroupLimit`` before the shuffle, so a
    hot user keeps only ``n`` rows per month and map task before anything moves.
    """
    return _top_of(typed_orders(lines, on_bad_number=on_bad_number), n)


def _top_of(orders: DataFrame, n: int = 2) -> DataFrame:
    best = top_n_per_group(orders.select("user_id", "year_month", "total"),
                           ["user_id", "year_month"], [F.desc("total")], n)
    return best.select("user_id", "year_month", "total", F.col("rank").cast("int"))


MONTHLY_TOP_ORDERS_SQL = ORDER_VALID_CTE + """
SELECT user_id, year_month, total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, year_month, unit_price * quantity AS total,
         row_number() OVER (PARTITION BY user_id, year_month ORDER BY unit_price * quantity DESC) AS rank
  FROM orders)
WHERE rank <= 2
"""


def _top_orders_text(top: DataFrame) -> DataFrame:
    line = F.concat(F.col("user_id"), F.lit(" "), F.col("year_month"), F.lit("\t"),
                    F.col("total").cast("string"))
    return top.orderBy(F.asc("user_id"), F.asc("year_month"), F.desc("total")).select(line.alias("value"))


def _read_top_orders(spark: SparkSession, path: str) -> DataFrame:
    pattern = r"(?s)^(.*) ([0-9]+)\t(.*)\z"
    back = read_lines_back(spark, path).select(
        F.regexp_extract("value", pattern, 1).alias("user_id"),
        F.regexp_extract("value", pattern, 2).alias("year_month"),
        F.regexp_extract("value", pattern, 3).cast("double").alias("total"))
    ranked = top_n_per_group(back, ["user_id", "year_month"], [F.desc("total")], 2)
    return ranked.select("user_id", "year_month", "total", F.col("rank").cast("int"))


def monthly_top_orders_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The strict batch job: text lines ``user_id year_month<TAB>total``, sorted by user,
    year-month as text and total descending.  A bad price or quantity after a valid time fails
    the job before anything is committed."""
    out = output or new_location(spark, "monthly-top-orders")
    top = monthly_top_orders(_orders(spark, data_dir, "order_feed"), on_bad_number="fail")
    _top_orders_text(top).write.mode("errorifexists").text(out)
    return _read_top_orders(spark, out)


def monthly_top_orders_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Like :func:`monthly_top_orders_job`, but lines with a valid time and a bad price or
    quantity go to ``quarantine`` (file, offset, line) instead of failing the job."""
    out = output or new_location(spark, "monthly-top-orders-q")
    # Both outputs come from one parse.  Only the columns they need are kept, and the raw
    # line only for the rows that are set aside.
    parsed = order_fields(_orders(spark, data_dir))
    bad = F.col("reason") == "bad_number"
    kept = parsed.select("src_file", "byte_offset", F.when(bad, F.col("line")).alias("line"),
                         "reason", "user_id", "order_time", "unit_price", "quantity", "price_dec")
    kept = freeze(kept, "parsed-orders")
    kept.where(bad).select("src_file", "byte_offset", "line") \
        .write.mode("errorifexists").parquet(f"{out}/quarantine")
    _top_orders_text(_top_of(valid_orders(kept))).write.mode("errorifexists").text(f"{out}/top")
    return _read_top_orders(spark, f"{out}/top")


def order_log_typed(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Cleaned-layer order table plus a quarantine table of rejected lines with a reason.

    One scan, one parse and one write: valid and rejected rows go to ``kind=orders`` and
    ``kind=quarantine`` under the output folder, each folder readable as its own table.
    """
    out = output or new_location(spark, "orders-typed")
    parsed = order_fields(_orders(spark, data_dir))
    valid = F.col("reason").isNull()
    typed = valid_orders(parsed, on_bad_number="keep")
    both = typed.select(
        F.when(valid, F.lit("orders")).otherwise(F.lit("quarantine")).alias("kind"),
        *[F.when(valid, F.col(c)).alias(c) if c not in ("src_file", "byte_offset") else F.col(c)
          for c in ORDER_COLUMNS],
        F.when(~valid, F.col("line")).alias("line"), "reason")
    both.write.mode("errorifexists").partitionBy("kind").parquet(out)
    return spark.read.parquet(f"{out}/kind=orders").select(*ORDER_COLUMNS)


def _rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("src_file", "byte_offset", "line", "reason")


def _quarantine(lines: DataFrame) -> DataFrame:
    return _rejected(order_fields(lines))


def order_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line that is not a valid order, with the first check it fails."""
    return _quarantine(_orders(spark, data_dir))


def user_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, exact spend and largest order per user and unpadded year-month."""
    orders = typed_orders(_orders(spark, data_dir))
    return orders.groupBy("user_id", "year_month").agg(
        F.count(F.lit(1)).alias("orders"), revenue().alias("spend"),
        F.max("total").alias("max_total"))


USER_MONTHLY_SPEND_SQL = ORDER_VALID_CTE + """
SELECT user_id, year_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(price_dec * quantity) AS DOUBLE) AS spend, max(unit_price * quantity) AS max_total
FROM orders GROUP BY user_id, year_month
"""


def order_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, distinct buying users and exact revenue per calendar month (``yyyy-MM``)."""
    orders = typed_orders(_orders(spark, data_dir)).withColumn("month", month_label("order_time"))
    return orders.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("users"),
        revenue().alias("revenue"))


ORDER_MONTHLY_REVENUE_SQL = ORDER_VALID_CTE + """
SELECT month, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(price_dec * quantity) AS DOUBLE) AS revenue
FROM orders GROUP BY month
"""


def top_products_per_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` products with the most exact revenue in each unpadded year-month."""
    orders = typed_orders(_orders(spark, data_dir))
    per_product = orders.groupBy("year_month", "product_id").agg(
        revenue().alias("revenue"), F.sum("amount").alias("__exact"), F.sum("quantity").cast("bigint").alias("units"))
    best = top_n_per_group(per_product, ["year_month"], [F.desc("revenue"), F.desc("__exact"), F.asc("product_id")], k)
    return best.select("year_month", F.col("rank").cast("int"), "product_id",
                       "revenue", "units")


TOP_PRODUCTS_PER_MONTH_SQL = ORDER_VALID_CTE + """
, p AS (SELECT year_month, product_id, sum(price_dec * quantity) AS rev, sum(quantity) AS units
        FROM orders GROUP BY ALL)
SELECT year_month, CAST(rank AS INTEGER) AS rank, product_id, CAST(rev AS DOUBLE) AS revenue,
       CAST(units AS BIGINT) AS units FROM (
  SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY rev DESC, product_id) AS rank FROM p)
WHERE rank <= 5
"""


def new_users_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose earliest valid order falls in each calendar month (``yyyy-MM``)."""
    orders = typed_orders(_orders(spark, data_dir))
    first = orders.groupBy("user_id").agg(F.min("order_time").alias("__first"))
    return first.groupBy(month_label("__first").alias("month")).agg(
        F.count(F.lit(1)).alias("new_users"))


NEW_USERS_PER_MONTH_SQL = ORDER_VALID_CTE + """
SELECT strftime(first_time, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS new_users
FROM (SELECT user_id, min(order_time) AS first_time FROM orders GROUP BY user_id) GROUP BY 1
"""


def late_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid orders filed under a later month than their own, per file month and order month."""
    orders = typed_orders(_orders(spark, data_dir)).where(F.col("late"))
    return orders.groupBy("file_month", "order_month").agg(F.count(F.lit(1)).alias("lines"))


LATE_ORDER_REPORT_SQL = ORDER_VALID_CTE + """
SELECT regexp_extract(src_file, '(?:^|/)(\\d{6})/', 1) AS file_month,
       strftime(order_time, '%Y%m') AS order_month, CAST(count(*) AS BIGINT) AS lines
FROM orders WHERE strftime(order_time, '%Y%m') < regexp_extract(src_file, '(?:^|/)(\\d{6})/', 1)
GROUP BY ALL
"""


def approx_order_total_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order totals per unpadded year-month.

    ``percentile_approx`` keeps a mergeable quantile summary per group; the rank error is at
    most ``1/accuracy`` of the group, and every answer is a total that occurs.
    """
    orders = typed_orders(_orders(spark, data_dir))
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    agg = orders.groupBy("year_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
    return agg.select("year_month", "orders", F.col("__q")[0].alias("p50"),
                      F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99"))


def order_line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts occurring in two or more rows, with the copy count and the first copy."""
    lines = _orders(spark, data_dir)
    first = F.min(F.struct("src_file", "byte_offset"))
    dup = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), first.alias("__first"))
    return dup.where(F.col("copies") >= 2).select(
        "line", "copies", F.col("__first.src_file").alias("first_file"),
        F.col("__first.byte_offset").alias("first_offset"))


ORDER_LINE_DEDUP_REPORT_SQL = """
SELECT line, CAST(count(*) AS BIGINT) AS copies,
       (min(struct_pack(f := src_file, o := byte_offset))).f AS first_file,
       (min(struct_pack(f := src_file, o := byte_offset))).o AS first_offset
FROM order_log GROUP BY line HAVING count(*) >= 2
"""


def order_record_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid order as one tab-joined record with a two-decimal (half-up) price."""
    orders = typed_orders(_orders(spark, data_dir))
    record = F.concat_ws("\t", "user_id", "year_month", "title", decimal_value("price_text", 38, 2).cast("string"),
                         F.col("quantity").cast("string"), "product_id")
    return orders.select("src_file", "byte_offset", record.alias("record"))


def grouped_sort_shards(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Valid orders in ``n`` shards by ``String.hashCode`` of the user id, numbered inside each
    shard by user, year-month as text and total descending."""
    orders = typed_orders(_orders(spark, data_dir)).select(
        "user_id", "year_month", "total").withColumn("shard", string_shard("user_id", n))
    numbered = number_rows(orders, [F.asc("user_id"), F.asc("year_month"), F.desc("total")],
                           groups=["shard"])
    return numbered.select("shard", "position", "user_id", "year_month", "total")


ORDER_LOG_TYPED_SQL = ORDER_VALID_CTE + r"""
SELECT src_file, byte_offset, user_id, order_time, title, unit_price, quantity, product_id,
       unit_price * quantity AS total, year_month,
       strftime(order_time, '%Y%m') < regexp_extract(src_file, '(?:^|/)(\d{6})/', 1) AS late
FROM orders
"""

ORDER_LOG_QUARANTINE_SQL = ORDER_VALID_CTE + """
SELECT s.src_file, s.byte_offset, s.line,
       CASE WHEN len(s.f) <> 6 THEN 'field_count' WHEN t.order_time IS NULL THEN 'bad_time'
            ELSE 'bad_number' END AS reason
FROM split s
LEFT JOIN timed t ON s.src_file = t.src_file AND s.byte_offset = t.byte_offset
LEFT JOIN orders o ON s.src_file = o.src_file AND s.byte_offset = o.byte_offset
WHERE o.src_file IS NULL
"""

ORDER_RECORD_TEXT_SQL = ORDER_VALID_CTE + """
SELECT src_file, byte_offset,
       concat_ws(chr(9), user_id, year_month, title,
                 CAST(CAST(round(price_dec, 2) AS DECIMAL(38, 2)) AS VARCHAR),
                 CAST(quantity AS VARCHAR), product_id) AS record
FROM orders
"""

# String.hashCode in DuckDB over code points, equal to UTF-16 units inside the BMP.
GROUPED_SORT_SHARDS_SQL = ORDER_VALID_CTE + """
, h AS (
  SELECT user_id, year_month, unit_price * quantity AS total,
         CAST((list_reduce(list_transform(string_split(user_id, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                          lambda acc, u: (31 * acc + u) & 4294967295, CAST(0 AS BIGINT))
               & 2147483647) % 4 AS INTEGER) AS shard
  FROM orders
)
SELECT shard, CAST(row_number() OVER (PARTITION BY shard ORDER BY user_id, year_month, total DESC) AS BIGINT)
       AS position, user_id, year_month, total
FROM h
"""


def repeat_buyers_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, its buyers, those who also bought in the month before, and their share."""
    month = F.trunc("order_time", "month").alias("m")
    bought = typed_orders(_orders(spark, data_dir)).select("user_id", month).distinct()
    before = bought.select("user_id", F.add_months("m", 1).alias("m"), F.lit(1).alias("again"))
    return bought.join(before, ["user_id", "m"], "left").groupBy(F.date_format("m", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("buyers"), F.count("again").alias("repeat_buyers"),
        (F.count("again") / F.count(F.lit(1))).alias("share"))


REPEAT_BUYERS_PER_MONTH_SQL = ORDER_VALID_CTE + """
, b AS (SELECT DISTINCT user_id, CAST(date_trunc('month', order_time) AS DATE) AS m FROM orders)
SELECT strftime(b.m, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS buyers, CAST(count(p.m) AS BIGINT) AS repeat_buyers,
       count(p.m) / count(*) AS share
FROM b LEFT JOIN b p ON p.user_id = b.user_id AND p.m = b.m - INTERVAL 1 MONTH GROUP BY b.m
"""


def order_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first orders, how many of its users buy in that and each later month."""
    month = (F.year("order_time") * 12 + F.month("order_time") - 1).alias("m")
    bought = typed_orders(_orders(spark, data_dir)).select("user_id", month).distinct()
    first = bought.groupBy("user_id").agg(F.min("m").alias("cohort"))
    users = bought.join(first, "user_id").groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_after")).agg(
        F.count(F.lit(1)).alias("users"))
    # One row per pair of months is left here.
    all_users = F.max(F.when(F.col("months_after") == 0, F.col("users"))).over(Window.partitionBy("cohort"))
    label = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return users.select(label.alias("cohort"), "months_after", "users", (F.col("users") / all_users).alias("share"))


ORDER_COHORT_RETENTION_SQL = ORDER_VALID_CTE + """
, b AS (SELECT DISTINCT user_id, date_trunc('month', order_time) AS m FROM orders),
f AS (SELECT user_id, min(m) AS c FROM b GROUP BY user_id),
g AS (SELECT c, datediff('month', c, m) AS n, count(*) AS users FROM b JOIN f USING (user_id) GROUP BY ALL)
SELECT strftime(g.c, '%Y-%m') AS cohort, CAST(n AS INTEGER) AS months_after, CAST(users AS BIGINT) AS users,
       users / (SELECT count(*) FROM f WHERE f.c = g.c) AS share
FROM g
"""


def order_warehouse_layers_job(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Order lines through three stored layers: ``raw`` (unchanged), ``clean`` (typed valid orders,
    equal lines once) and ``report`` (a profile of each customer), which is returned."""
    out = output or new_location(spark, "order-layers")
    _orders(spark, data_dir).write.mode("errorifexists").parquet(f"{out}/raw")
    once = spark.read.parquet(f"{out}/raw").groupBy("line").agg(F.min(F.struct("src_file", "byte_offset")).alias("at"))
    clean = typed_orders(once.select("at.src_file", "at.byte_offset", "line")).select(*ORDER_COLUMNS, "amount", "price_text")
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    profile = spark.read.parquet(f"{out}/clean").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("product_id").alias("products"), revenue().alias("spend"),
        F.min("order_time").alias("first_order"), F.max("order_time").alias("last_order"))
    profile.write.mode("errorifexists").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


ORDER_WAREHOUSE_LAYERS_JOB_SQL = ORDER_VALID_CTE + """
, u AS (SELECT DISTINCT line, user_id, product_id, order_time, price_dec, quantity FROM orders)
SELECT user_id, CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT product_id) AS BIGINT) AS products,
       CAST(sum(price_dec * quantity) AS DOUBLE) AS spend, min(order_time) AS first_order, max(order_time) AS last_order
FROM u GROUP BY user_id
"""


def order_two_key_lookup_job(spark: SparkSession, data_dir: str, user_id: str = "99990000001", product_id: str = "89990000042",
                             location: str | None = None) -> DataFrame:
    """The orders of one user and those of one product, from one stored table that serves both lookups."""
    loc = location or new_location(spark, "orders-by-two-keys")
    columns = ["src_file", "byte_offset", "user_id", "product_id", "order_time", "total"]
    # The ranges of both keys are measured before the rows are laid out, so the log is parsed once.
    write_by_two_keys(freeze(typed_orders(_orders(spark, data_dir)).select(*columns), "typed-orders"), loc, "user_id", "product_id")
    stored = spark.read.parquet(loc)
    wanted = [("user", stored.where(F.col("user_id") == user_id)), ("product", stored.where(F.col("product_id") == product_id))]
    user, product = (rows.select(F.lit(name).alias("lookup"), *columns) for name, rows in wanted)
    return user.union(product)


ORDER_TWO_KEY_LOOKUP_SQL = ORDER_VALID_CTE + """
SELECT lookup, src_file, byte_offset, user_id, product_id, order_time, unit_price * quantity AS total
FROM orders, (VALUES ('user'), ('product')) AS l(lookup)
WHERE CASE lookup WHEN 'user' THEN user_id = '99990000001' ELSE product_id = '89990000042' END
"""


def order_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that a user ordered in the same calendar month, by how many users."""
    baskets = typed_orders(_orders(spark, data_dir)).select("user_id", "order_month", "product_id")
    return count_pairs(baskets, "user_id", "order_month", "product_id").select(
        F.col("a").alias("product_a"), F.col("b").alias("product_b"), "users")


ORDER_BASKET_PAIRS_SQL = ORDER_VALID_CTE + """
, b AS (SELECT DISTINCT user_id, month, product_id FROM orders)
SELECT a.product_id AS product_a, b.product_id AS product_b, CAST(count(DISTINCT a.user_id) AS BIGINT) AS users
FROM b a JOIN b ON a.user_id = b.user_id AND a.month = b.month AND a.product_id < b.product_id GROUP BY ALL
"""
