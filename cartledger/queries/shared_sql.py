"""DuckDB SQL expressions and CTEs shared by multiple queries."""

from __future__ import annotations

MONEY = "DECIMAL(18,2)"
IS_LATE_NIGHT = "(local_hour >= 22 OR local_hour < 4)"
BAND_NUMBER = """CASE WHEN total < 0 THEN 0 WHEN total < 10 THEN 1 WHEN total < 25 THEN 2
    WHEN total < 50 THEN 3 WHEN total < 100 THEN 4 WHEN total < 250 THEN 5
    WHEN total < 1000000000000 THEN 6 ELSE 0 END"""


def as_single_account(sql: str) -> str:
    """Rewrite a query to treat all warehouse rows as belonging to account 0."""
    for table in ("wh_orders", "wh_items", "wh_refunds"):
        sql = sql.replace(table, f"(SELECT * REPLACE (0 AS account_id) FROM {table})")
    return sql


def money_sum(amount: str, where: str = "true") -> str:
    """Build a sum with cent precision that returns 0 if no rows match."""
    return f"coalesce(sum({amount}) FILTER ({where}), 0)::{MONEY}"


def ratio(numerator: str, denominator: str, default: str = "NULL") -> str:
    """Build an unrounded division that returns ``default`` on null input or division by zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), {default})"


def rounded_ratio(numerator: str, denominator: str, scale: int) -> str:
    """Build a rounded division in integer arithmetic, for operands with up to two decimals."""
    n, d = (f"(({operand}) * 100)::HUGEINT" for operand in (numerator, denominator))
    magnitude = f"(2 * {10**scale} * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)"
    unscaled_value = f"(sign({n}) * sign({d}) * ({magnitude}))::DECIMAL(18,0)"
    return f"({unscaled_value} * {10**-scale})::DECIMAL(18,{scale})"


def number(text: str) -> str:
    """Build SQL that parses ``text`` as a decimal, returning null if invalid or out of range."""
    return rf"""CASE WHEN regexp_full_match({text}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND abs(try_cast({text} AS DOUBLE)) < 1e9
        THEN round(try_cast(trim({text}) AS DECIMAL(38,20)), 6)::DECIMAL(28,6) END"""


def instant(text: str) -> str:
    """Build SQL that parses ``text`` as a UTC timestamp, returning null if invalid."""
    time_pattern = r"[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"
    offset_pattern = r"Z|[+-](0\d|1[0-7]):[0-5]\d|[+-]18:00"
    return rf"""CASE WHEN regexp_full_match({text},
            '(19[7-9]\d|20\d\d)-\d\d-\d\d({time_pattern}({offset_pattern})?)?')
        THEN try_cast(regexp_replace({text}, '({offset_pattern})$', '') AS TIMESTAMP) - coalesce(
            try_cast(ltrim(regexp_extract({text}, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL),
            INTERVAL 0 HOUR) END"""


def to_local_time(utc_timestamp: str, time_zone: str = "'America/Detroit'") -> str:
    """Build SQL that converts a UTC timestamp to local time in ``time_zone``."""
    return f"timezone({time_zone}, timezone('UTC', {utc_timestamp}))"


def persona(items: str, late_items: str, spend: str, refunded: str) -> str:
    """Build SQL that assigns a shopper persona from the late-night share and refund rate."""
    refund_check_prefix = f"{spend} <> 0 AND 100 * {refunded} * sign({spend})"
    return f"""'The ' || CASE WHEN 100 * {late_items} >= 20 * {items} THEN 'Nocturnal'
            WHEN 100 * {late_items} <= 8 * {items} THEN 'Daylight' ELSE 'Twilight' END
        || CASE WHEN {refund_check_prefix} >= 40 * abs({spend}) THEN ' Boomerang Buyer'
            WHEN {refund_check_prefix} >= 15 * abs({spend}) THEN ' Selective Keeper'
            ELSE ' No-Regrets Shopper' END"""


def rule_matches(table: str) -> str:
    """Build CTEs for each product name's matching rules (``matches``) and first match (``winners``)."""

    def pad_non_ascii(text: str) -> str:
        """Wrap non-ASCII alphanumerics in underscores, as DuckDB word boundaries are ASCII-only."""
        return (
            rf"regexp_replace({text}, '[^\x00-\x7f\PL]|[^\x00-\x7f\PN]', '_\0_', 'g')"
        )

    return f"""
matches AS (
    SELECT name, rule_no, category
    FROM (SELECT DISTINCT coalesce(product_name, '') AS name FROM {table})
    JOIN category_rules ON regexp_matches({pad_non_ascii("lower(name)")}, {pad_non_ascii("name_regex")})
),
winners AS (
    SELECT name, min(rule_no) AS rule_no, arg_min(category, rule_no) AS category
    FROM matches GROUP BY name
)"""


_SPACE = r"[\s\v\pZ\x{85}]"
_TRIM = f"'^{_SPACE}+|{_SPACE}+$', '', 'g'"
PAYMENT = rf"""coalesce(nullif(array_to_string(list_sort([
    regexp_replace(piece, {_TRIM})
    FOR piece IN string_split(replace(regexp_replace(regexp_replace(regexp_replace(
        payment_method_type, '{_SPACE}*-{_SPACE}*\p{{Nd}}+', '', 'g'), '\p{{Nd}}', '', 'g'),
        {_TRIM}), 'Gift Certificate/Card', 'Gift Card'), ' and ')
    IF regexp_replace(piece, {_TRIM}) <> '']), ' + '), ''), 'Other')"""

VALID_LINES = f"""
parsed AS (
    SELECT * REPLACE (coalesce(order_id, '') AS order_id), {instant("order_date")} AS ts,
        coalesce({number("total_amount")}, 0) AS amount
    FROM order_history
),
lines AS (
    SELECT *, round(amount, 2)::{MONEY} AS total, {to_local_time("ts")} AS clock,
        clock::DATE AS local_date, hour(clock)::INT AS local_hour
    FROM parsed
),
kept AS (SELECT * FROM lines WHERE order_status = 'Closed' AND ts IS NOT NULL),
kept_orders AS (
    SELECT account_id, order_id, min(line_id) AS first_line_id, min(local_date) AS order_date,
        count(*) AS n_items, sum(amount)::DECIMAL(28,6) AS order_total, sum(total) AS gross
    FROM kept GROUP BY ALL
)"""

CLEAN_ITEMS = f"""{VALID_LINES}, {rule_matches("order_history")},
clean_items AS (
    SELECT kept.*, coalesce(category, 'Other') AS category, {PAYMENT} AS payment
    FROM kept LEFT JOIN winners ON name = coalesce(product_name, '')
)"""

LATEST_BATCHES = f"""
completed AS (
    SELECT account_id, coalesce(order_id, '') AS order_id,
        coalesce(refund_date, '') AS refund_date, coalesce(creation_date, '') AS creation_date,
        coalesce(refund_amount, '') AS refund_amount,
        coalesce(reversal_reason, '') AS reversal_reason,
        coalesce({number("refund_amount")}, 0) AS claimed
    FROM refund_details WHERE payment_status = 'Completed' AND disbursement_type = 'Refund'
),
latest AS (
    SELECT * FROM completed
    QUALIFY rank() OVER (
        PARTITION BY account_id, order_id, refund_date ORDER BY creation_date DESC) = 1
)"""

_SCALED_REFUND = rounded_ratio(
    "(claimed * 1000000)::HUGEINT * (order_total * 1000000)::HUGEINT",
    "(claims * 1000000)::HUGEINT * 1000000",
    2,
)
_PAID_AT = f"coalesce({instant('refund_date')}, {instant('creation_date')})"
# Must follow VALID_LINES or CLEAN_ITEMS in the WITH clause.
PAID_REFUNDS = f"""{LATEST_BATCHES},
paid AS (
    SELECT account_id, order_id, claimed,
        CASE WHEN claims <> 0 AND claims > order_total + 0.01 THEN {_SCALED_REFUND}
            ELSE round(claimed, 2) END::{MONEY} AS amount,
        coalesce(nullif(reversal_reason, ''), 'Unknown') AS reason,
        coalesce({to_local_time(_PAID_AT)}::DATE, order_date) AS paid_on
    FROM (SELECT *, sum(claimed) OVER (PARTITION BY account_id, order_id) AS claims FROM latest)
    JOIN kept_orders USING (account_id, order_id)
)"""

STORED_ORDERS = f"""
item_sums AS (
    SELECT order_key, {money_sum("total")} AS order_total, count(*) AS n_items
    FROM wh_items GROUP BY ALL
),
refund_sums AS (
    SELECT order_key, {money_sum("amount")} AS refunded, count(*) AS refunds
    FROM wh_refunds GROUP BY ALL
),
stored_orders AS (
    SELECT order_key, account_id, order_date, order_total, n_items,
        coalesce(refunded, 0)::{MONEY} AS refunded
    FROM wh_orders JOIN item_sums USING (order_key) LEFT JOIN refund_sums USING (order_key)
)"""

DATED_REFUNDS = """
dated_refunds AS (
    SELECT * FROM wh_refunds
    JOIN (SELECT order_key, min(local_date) AS order_date FROM wh_items GROUP BY ALL)
    USING (order_key)
)"""
