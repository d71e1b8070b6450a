"""Column expressions shared by the jobs.  All are built-in Spark expressions (no UDFs)."""

from larder.functions.dates import file_day, parse_ymd_date, parse_ymd_timestamp, date_partition_columns
from larder.functions.prices import finite_or_null, is_valid_price, parse_price, price_problem
from larder.functions.text import email_key, split_full_name

__all__ = [
    "date_partition_columns", "email_key", "file_day", "finite_or_null", "is_valid_price",
    "parse_price", "parse_ymd_date", "parse_ymd_timestamp", "price_problem", "split_full_name",
]
