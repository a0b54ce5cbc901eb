"""Column expressions shared by the operators and jobs."""

from quarry.functions.formatting import delimited_line
from quarry.functions.hashing import string_shard, text_shard
from quarry.functions.text import (
    decimal_value,
    digits_int,
    double_value,
    field,
    field_count,
    java_split,
    strict_int,
    strict_long,
    unicode_terms,
)
from quarry.functions.time import (
    epoch_millis_timestamp,
    epoch_millis_year,
    hive_timestamp_text,
    month_label,
    order_time,
    search_time,
    year_month,
)

__all__ = [
    "decimal_value", "delimited_line", "digits_int", "double_value", "epoch_millis_timestamp",
    "epoch_millis_year", "field", "field_count", "hive_timestamp_text",
    "java_split", "month_label", "order_time", "search_time", "strict_int",
    "strict_long", "string_shard", "text_shard", "unicode_terms", "year_month",
]
