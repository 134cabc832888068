"""DuckDB SQL for the expected results of the ``streams`` jobs after all input is processed."""

from cartledger.queries.shared_sql import (
    CLEAN_ITEMS,
    IS_LATE_NIGHT,
    VALID_LINES,
    LATEST_BATCHES,
    MONEY,
    PAID_REFUNDS,
    money_sum,
)

STREAM_LOAD_ITEMS = f"""
WITH {CLEAN_ITEMS}
SELECT local_date, category, count(*) AS items, count(*) FILTER ({IS_LATE_NIGHT}) AS late_items,
    {money_sum("total")} AS spend
FROM clean_items GROUP BY ALL
"""

STREAM_REFUND_BATCHES = f"""
WITH {LATEST_BATCHES}
SELECT account_id, order_id, refund_date, creation_date, count(*) AS refunds,
    max(logged) - count(*) AS superseded, round(sum(claimed), 2)::{MONEY} AS amount
FROM latest
JOIN (SELECT account_id, order_id, refund_date, count(*) AS logged FROM completed GROUP BY ALL)
    USING (account_id, order_id, refund_date)
GROUP BY ALL
"""

STREAM_ORDER_BALANCES = f"""
WITH {VALID_LINES}, {PAID_REFUNDS}
SELECT account_id, order_id, order_date, n_items, gross::{MONEY} AS order_total,
    count(amount) AS refunds, {money_sum("amount")} AS refunded
FROM kept_orders LEFT JOIN paid USING (account_id, order_id) GROUP BY ALL
"""

STREAM_MONTHLY_SPEND = f"""
SELECT strftime(local_date, '%Y-%m') AS month, {money_sum("total")} AS spend,
    count(DISTINCT order_key) AS orders, count(*) AS items
FROM wh_items GROUP BY ALL
"""

STREAM_BUYING_STREAKS = """
WITH steps AS (
    SELECT *, local_date - lag(local_date) OVER (PARTITION BY account_id ORDER BY local_date) AS gap
    FROM (SELECT DISTINCT account_id, local_date FROM wh_items)
),
runs AS (
    SELECT account_id, run, min(local_date) AS starts, max(local_date) AS ends, count(*) AS days,
        max(gap) AS gap
    FROM (
        SELECT *,
            count(*) FILTER (gap > 1) OVER (PARTITION BY account_id ORDER BY local_date) AS run
        FROM steps)
    GROUP BY ALL
)
SELECT account_id, min(starts) AS first_day, max(ends) AS last_day, sum(days)::INT AS shop_days,
    max(days)::INT AS longest_streak, arg_max(days, run)::INT AS current_streak,
    coalesce(max(gap), 0)::INT AS longest_gap
FROM runs GROUP BY account_id
"""
