"""Typed views of the raw line tables: the parse steps every job over a dataset shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json import json_fields
from quarry.functions.text import (decimal_value, digits_int, double_value, field, java_split,
                                   strict_int, strict_long)
from quarry.functions.time import (ORDER_TIME_PATTERN, SEARCH_TIME_PATTERN,
                                   epoch_millis_timestamp, epoch_millis_year,
                                   order_time_from_parts, search_time_from_parts, time_parts,
                                   year_month)

SEARCH_DAY_PATTERN = r"(?:^|/)(\d{8})/"
FILE_MONTH_PATTERN = r"(?:^|/)(\d{6})/"
SCORE_MONTH_PATTERN = r"month=([^/]*)/"
#: Prices up to this length have at most 12 decimals and 13 digits, so a decimal holds them exactly.
SHORT_PRICE = 13


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add ``columns`` so that each is computed once per row.

    Spark pushes a filter below the projection that defines the columns it tests, inlining
    their whole definitions; for a parse that references the split fields many times this
    multiplies the work.  The columns are computed together in one projection (generated code
    with common subexpressions shared) into a struct, and a generator unpacks the struct.  A
    filter on a generator's output is not pushed below it, so later filters read plain values.
    """
    packed = df.withColumn("__packed", F.struct(*[c.alias(name) for name, c in columns.items()]))
    return packed.select(*[F.col(c) for c in df.columns], F.inline(F.array("__packed")))


def _ymd_date(text: Column) -> Column:
    return F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date")


# ---------------------------------------------------------------- search log

def search_fields(lines: DataFrame) -> DataFrame:
    """Search lines with ``fields`` (Java split on tab), ``n_fields`` and the file's ``day``."""
    split = java_split("line", "\t")
    return computed_once(lines, {
        "fields": split,
        "n_fields": F.size(split),
        "day": F.regexp_extract("src_file", SEARCH_DAY_PATTERN, 1),
    })


def clean_searches(lines: DataFrame) -> DataFrame:
    """Clean search lines (exactly 6 fields) with the raw fields named.

    Columns added: ``day``, ``event_text``, ``user_id``, ``query``, ``rank_text``,
    ``click_text``, ``url``.
    """
    f = F.col("fields")
    return (search_fields(lines).where(F.col("n_fields") == 6)
            .withColumn("event_text", field(f, 1))
            .withColumn("user_id", field(f, 2))
            .withColumn("query", field(f, 3))
            .withColumn("rank_text", field(f, 4))
            .withColumn("click_text", field(f, 5))
            .withColumn("url", field(f, 6)))


def typed_searches(lines: DataFrame) -> DataFrame:
    """Clean search lines as typed events (time, rank, click order, late flag)."""
    clean = clean_searches(lines)
    day_date = _ymd_date(F.col("day"))
    typed = computed_once(clean, {
        "event_time": search_time_from_parts(time_parts("event_text", SEARCH_TIME_PATTERN)),
        "result_rank": digits_int("rank_text"),
        "click_order": digits_int("click_text"),
        "day_date": day_date,
    })
    return typed.withColumn("late", F.to_date("event_time") < F.col("day_date"))


# ---------------------------------------------------------------- order log

def order_fields(lines: DataFrame) -> DataFrame:
    """Order lines with parsed parts and ``reason``: NULL for a valid order, else
    ``field_count``, ``bad_time`` or ``bad_number``, checked in that order."""
    f = F.col("fields")
    split = lines.withColumn("fields", java_split("line", "\t"))
    time_text = field(f, 2)
    parts = time_parts(time_text, ORDER_TIME_PATTERN)
    price_text = field(f, 4)
    df = computed_once(split, {
        "n_fields": F.size(f),
        "user_id": field(f, 1),
        "order_time": order_time_from_parts(parts),
        "title": field(f, 3),
        "price_text": price_text,
        "quantity_text": field(f, 5),
        "product_id": field(f, 6),
        "price_dec": F.when(F.octet_length(price_text) <= SHORT_PRICE, decimal_value(price_text, 27, 12)),
        "unit_price": double_value(price_text),
        "quantity": strict_int(field(f, 5)),
    })
    reason = (F.when(F.col("n_fields") != 6, F.lit("field_count"))
              .when(F.col("order_time").isNull(), F.lit("bad_time"))
              .when(F.col("unit_price").isNull() | F.col("quantity").isNull(), F.lit("bad_number")))
    return df.withColumn("reason", reason)


def typed_orders(lines: DataFrame, on_bad_number: str = "drop") -> DataFrame:
    """Valid orders with ``total``, exact ``amount``, ``year_month`` and ``late``.

    ``on_bad_number='fail'`` makes the job raise on a line with a valid time but a bad price or
    quantity (a bad time alone still drops the line), as the strict batch job requires;
    ``'keep'`` keeps every line with its ``reason`` (the derived columns are then only
    meaningful where ``reason`` is NULL).
    """
    return valid_orders(order_fields(lines), on_bad_number)


def valid_orders(df: DataFrame, on_bad_number: str = "drop") -> DataFrame:
    """:func:`typed_orders` over lines already parsed by :func:`order_fields`."""
    if on_bad_number == "fail":
        fail = F.raise_error(F.concat(
            F.lit("unparseable price or quantity in "), F.col("src_file"), F.lit(" at offset "),
            F.col("byte_offset").cast("string")))
        # The raise sits in the filter itself, so every such line reaches it.
        df = df.where(F.when(F.col("reason") == "bad_number", fail.cast("boolean"))
                      .otherwise(F.col("reason").isNull()))
    elif on_bad_number == "drop":
        df = df.where(F.col("reason").isNull())
    file_month = F.regexp_extract("src_file", FILE_MONTH_PATTERN, 1)
    return (df
            .withColumn("total", F.col("unit_price") * F.col("quantity"))
            .withColumn("amount", F.col("price_dec") * F.col("quantity"))
            .withColumn("year_month", year_month("order_time"))
            .withColumn("order_month", year_month("order_time", padded=True))
            .withColumn("file_month", file_month)
            .withColumn("late", F.col("order_month") < file_month))


def revenue() -> Column:
    """The sum of price times quantity over valid orders, exact to the last digit before it becomes a double.

    It needs ``amount``, ``price_text``, ``quantity`` and ``total``.  Prices that are too long for
    ``amount`` are summed by parts of 18 digits.  They count exactly with up to 26 digits before and 54
    after the point, and as doubles beyond.
    """
    price = F.when(F.octet_length("price_text") > SHORT_PRICE, F.regexp_replace("price_text", r"[\x00-\x20+]", ""))
    times = F.when(F.startswith(price, F.lit("-")), -F.col("quantity")).otherwise(F.col("quantity"))
    whole, digits = F.regexp_extract(price, r"^-?0*([0-9]*)", 1), F.rpad(F.regexp_extract(price, r"\.([0-9]*)", 1), 54, "0")
    parts = [F.when(F.length(whole) <= 26, whole), *(F.substring(digits, i, 18) for i in (1, 19, 37))]
    sums = [F.coalesce(F.sum(F.concat(F.lit("0"), x).cast("decimal(27,0)") * times), F.lit(0)).cast("decimal(38,0)") for x in parts]
    short = F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,12)")
    beyond = F.coalesce(F.sum(F.when(F.length(whole) > 26, F.col("total"))), F.lit(0.0))
    return F.when(F.count(price) == 0, short.cast("double")).otherwise(_nearest_double(short.cast("decimal(36,12)"), sums) + beyond)


def _nearest_double(short: Column, sums: list[Column]) -> Column:
    """The double nearest to short + sums[0] + sums[1] / 10**18 + sums[2] / 10**36 + ..."""
    whole = F.floor(short).cast("decimal(24,0)")
    millionths = ((short - whole).cast("decimal(13,12)") * F.lit(10**12)).cast("decimal(13,0)") * F.lit(10**6)
    parts = F.array(*(x.cast("decimal(38,0)") for x in [*sums[:1:-1], sums[1] + millionths, sums[0] + whole]))

    def step(done: Column, part: Column) -> Column:
        """Keep 18 digits of a part and carry what is above them."""
        rest = F.pmod(part + done["carry"], F.lit(10**18)).cast("decimal(18,0)")
        above = ((part + done["carry"] - rest) / F.lit(10**18)).cast("decimal(38,0)")
        return F.struct(above.alias("carry"), F.concat(F.lpad(rest.cast("string"), 18, "0"), done["digits"]).alias("digits"))

    def value(parts: Column) -> Column:
        """The double, or null if it is negative."""
        start = F.struct(F.lit(0).cast("decimal(38,0)").alias("carry"), F.lit("").alias("digits"))
        text = lambda x: F.concat(x["carry"].cast("string"), F.substring(x["digits"], 1, 18), F.lit("."), F.substring(x["digits"], 19, 99))
        return F.aggregate(parts, start, step, lambda x: F.when(x["carry"] >= 0, text(x).cast("double")))

    return F.coalesce(value(parts), -value(F.transform(parts, lambda x: -x)))


ORDER_COLUMNS = ["src_file", "byte_offset", "user_id", "order_time", "title", "unit_price",
                 "quantity", "product_id", "total", "year_month", "late"]


# ---------------------------------------------------------------- payroll

def payroll_fields(lines: DataFrame) -> DataFrame:
    """Salary lines with ``name``, ``age``, ``salary`` and ``good`` (>= 3 fields, both ints)."""
    f = F.col("fields")
    split = lines.withColumn("fields", java_split("line", "\t"))
    age, salary = strict_int(field(f, 2)), strict_int(field(f, 3))
    return computed_once(split, {
        "name": field(f, 1),
        "age": age,
        "salary": salary,
        "good": (F.size(f) >= 3) & age.isNotNull() & salary.isNotNull(),
    })


# ---------------------------------------------------------------- ratings

RATING_COLUMNS = ["movie", "rate", "timestamp", "uid", "year"]


def typed_ratings(json_lines: DataFrame, col: str = "data") -> DataFrame:
    """Typed ratings: top-level ``movie``, ``rate`` (ints), ``timeStamp`` read as epoch
    milliseconds, ``uid`` unchanged, and the UTC ``year`` as text; NULL where unparseable."""
    j = json_lines.withColumn("__j", json_fields(col, ["movie", "rate", "timeStamp", "uid"]))
    millis = strict_long(F.col("__j.timeStamp"))
    typed = computed_once(j, {
        "movie": strict_int(F.col("__j.movie")),
        "rate": strict_int(F.col("__j.rate")),
        "millis": millis,
        "timestamp": epoch_millis_timestamp(millis),
        "uid": F.col("__j.uid"),
        "year": epoch_millis_year(millis),
    })
    return typed.drop("__j")


# ---------------------------------------------------------------- scores

def typed_scores(lines: DataFrame) -> DataFrame:
    """Score lines with ``month``, ``student_id``, ``course_id``, ``score`` (int or NULL) and
    ``valid_score`` (ASCII digits from 0 to 100)."""
    f = F.col("fields")
    split = lines.withColumn("fields", java_split("line", "\t"))
    raw_score = field(f, 3)
    digits = digits_int(raw_score)
    return computed_once(split, {
        "month": F.regexp_extract("src_file", SCORE_MONTH_PATTERN, 1),
        "student_id": field(f, 1),
        "course_id": field(f, 2),
        "score": strict_int(raw_score),
        "valid_score": F.when(digits.between(0, 100), digits),
    })


# ---------------------------------------------------------------- generic

def scan_delimited(lines: DataFrame, schema: list[tuple[str, str]], sep: str = "\t",
                   on_error: str = "fail", col: str = "line") -> DataFrame:
    """Type the leading fields of each line by position (``[(name, type), ...]``).

    Fields split the Java way and extra fields are ignored.  Integer types accept an optional
    sign and ASCII digits only.  A short line or a field that does not convert fails the job
    (``on_error='fail'``) or drops the line (``'drop'``).
    """
    f = F.col("__fields")
    df = lines.withColumn("__fields", java_split(col, sep))
    typed = {}
    for i, (name, kind) in enumerate(schema, start=1):
        raw = field(f, i)
        if kind in ("int", "integer"):
            typed[name] = strict_int(raw)
        elif kind in ("bigint", "long"):
            typed[name] = strict_long(raw)
        elif kind == "double":
            typed[name] = double_value(raw)
        elif kind == "string":
            typed[name] = raw
        else:
            typed[name] = raw.try_cast(kind)
    parsed = computed_once(df, typed)
    ok = F.lit(True)
    for name in typed:
        ok = ok & F.col(name).isNotNull()
    if on_error == "fail":
        fail = F.raise_error(F.concat(F.lit("line does not match the schema: "), F.col(col)))
        parsed = parsed.where(F.when(ok, F.lit(True)).otherwise(fail.cast("boolean")))
    else:
        parsed = parsed.where(ok)
    return parsed.drop("__fields")
