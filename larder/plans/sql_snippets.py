"""DuckDB expressions that state the shared parsing rules in SQL, for the reference queries."""

from larder.functions.dates import MONTH_ABBREVIATIONS, YMD_PATTERN
from larder.functions.prices import VALID_PRICE_PATTERN


def _ymd_part(col: str, group: int) -> str:
    return f"regexp_extract({col}, '{YMD_PATTERN}', {group})"


def ymd_date_sql(col: str) -> str:
    """DuckDB DATE of a year-month-day text by the rule of :mod:`larder.functions.dates`."""
    months = ", ".join(f"'{m}'" for m in MONTH_ABBREVIATIONS)
    month_text = _ymd_part(col, 2)
    month = (f"CASE WHEN regexp_matches({month_text}, '^\\d+$') THEN TRY_CAST({month_text} AS INT) "
             f"ELSE list_position([{months}], lower({month_text})) END")
    return (f"CASE WHEN regexp_matches({col}, '{YMD_PATTERN}') THEN "
            f"CAST(try_strptime(printf('%s-%02d-%02d', {_ymd_part(col, 1)}, {month}, "
            f"TRY_CAST({_ymd_part(col, 3)} AS INT)), '%Y-%m-%d') AS DATE) END")


def ymd_timestamp_sql(col: str) -> str:
    return f"CAST({ymd_date_sql(col)} AS TIMESTAMP)"


def valid_price_sql(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '{VALID_PRICE_PATTERN}'), false)"


def price_sql(col: str) -> str:
    core = f"lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'))"
    return (f"CASE WHEN NOT {valid_price_sql(col)} THEN NULL "
            f"WHEN regexp_matches({core}, '^[+-]?nan$') THEN CAST('nan' AS DOUBLE) "
            f"WHEN regexp_matches({core}, '^\\+?inf(inity)?$') THEN CAST('inf' AS DOUBLE) "
            f"WHEN regexp_matches({core}, '^-inf(inity)?$') THEN CAST('-inf' AS DOUBLE) "
            f"ELSE TRY_CAST({core} AS DOUBLE) END")


def finite_sql(col: str) -> str:
    return f"CASE WHEN NOT isnan({col}) AND NOT isinf({col}) THEN {col} END"


def silver_sales_cte() -> str:
    """``silver`` CTE: bronze sales lines cleaned by the silver rules."""
    return (
        "silver AS (SELECT CustomerId AS client_id, "
        f"{ymd_timestamp_sql('PurchaseDate')} AS purchase_date, Product AS product_name, "
        f"{price_sql('Price')} AS price, {ymd_date_sql('PurchaseDate')} AS purchase_day, file_name "
        f"FROM raw_sales WHERE {valid_price_sql('Price')})"
    )
