"""DuckDB SQL equivalents of the ``ranges`` queries, joining each request to its items."""

from cartledger.queries.shared_sql import (
    BAND_NUMBER,
    DATED_REFUNDS,
    IS_LATE_NIGHT,
    MONEY,
    instant,
    money_sum,
    persona,
    ratio,
    to_local_time,
)

_SPEND = f"{money_sum('total')} AS spend"


def _resolved_ranges_cte(purchases: str) -> str:
    bounds = "coalesce(date_from, first_day), coalesce(date_to, last_day)"
    return f"""
ranges AS (
    SELECT request_id, account_id, least({bounds}) AS date_from, greatest({bounds}) AS date_to
    FROM range_requests JOIN (
        SELECT account_id, min(local_date) AS first_day, max(local_date) AS last_day
        FROM {purchases} GROUP BY ALL
    ) USING (account_id)
)"""


def _row_no(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY request_id ORDER BY {order_by})::INT"


def _percent(part: str, total: str) -> str:
    return ratio(f"100 * {part}", total, "0")


_IN_RANGE = f"""
WITH {_resolved_ranges_cte("wh_items")}, {DATED_REFUNDS},
widths AS (SELECT *, if(year(date_from) = year(date_to), 7, 4) AS width FROM ranges),
bought AS (
    SELECT *, strftime(local_date, '%Y-%m') AS month, left(month, width) AS bucket
    FROM widths JOIN wh_items USING (account_id) WHERE local_date BETWEEN date_from AND date_to
),
returned AS (
    SELECT *, left(order_date::VARCHAR, width) AS bucket
    FROM widths JOIN dated_refunds USING (account_id)
    WHERE order_date BETWEEN date_from AND date_to
),
months AS (
    SELECT request_id, strftime(start, '%Y-%m') AS month, left(month, width) AS bucket
    FROM (
        SELECT *, unnest(generate_series(
            date_trunc('month', date_from), date_to::TIMESTAMP, INTERVAL 1 MONTH)) AS start
        FROM widths)
),
buckets AS (SELECT DISTINCT request_id, bucket FROM months),
categories AS (
    SELECT request_id, category, {_SPEND}, count(*) AS items,
        {_row_no("sum(total) DESC, category")} AS row_no
    FROM bought GROUP BY 1, 2
),
sums AS (
    SELECT r.request_id, r.date_from, r.date_to, (r.date_to - r.date_from + 1)::INT AS span_days,
        {money_sum("total")} AS gross, count(item_id) AS items,
        count(DISTINCT order_key) AS orders, count(DISTINCT local_date)::INT AS shop_days,
        count(item_id) FILTER ({IS_LATE_NIGHT}) AS late_items,
        count(item_id) FILTER (shipping_charge <= 0) AS free_items,
        {money_sum("shipping_charge")} AS shipping_paid,
        {money_sum("total", where="isodow(local_date) > 5")} AS weekend_spend,
        (SELECT {money_sum("amount")} FROM returned WHERE request_id = r.request_id) AS refunded
    FROM ranges r LEFT JOIN bought USING (request_id) GROUP BY 1, 2, 3
)"""

DATE_PRESETS = """
WITH histories AS (
    SELECT account_id, min(local_date) AS first_day, max(local_date) AS last_day
    FROM wh_items GROUP BY ALL
),
presets AS (
    SELECT account_id, 'All time' AS preset, 1 AS row_no, first_day AS starts, last_day AS ends
    FROM histories
    UNION ALL
    SELECT account_id, 'Last 12 mo', 2,
        make_date(year(last_day) - 1, month(last_day), 1) + (day(last_day) - 1)::INT, last_day
    FROM histories
    UNION ALL
    SELECT account_id, y::VARCHAR, 2 + rank() OVER (PARTITION BY account_id ORDER BY y DESC),
        make_date(y, 1, 1), make_date(y, 12, 31)
    FROM (SELECT DISTINCT account_id, year(local_date) AS y FROM wh_items)
)
SELECT account_id, preset, row_no::INT AS row_no,
    greatest(starts, first_day) AS date_from, least(ends, last_day) AS date_to
FROM presets JOIN histories USING (account_id)
"""

RANGE_KPIS = f"""{_IN_RANGE}
SELECT request_id, date_from, date_to, gross, refunded, (gross - refunded)::{MONEY} AS net,
    orders, items,
    (SELECT count(DISTINCT order_key) FROM returned WHERE request_id = sums.request_id)
        AS refunded_orders,
    {_percent("refunded", "gross")} AS refund_pct,
    {ratio("gross", "orders", "0")} AS avg_order_value,
    gross::DOUBLE / (date_diff('month', date_from, date_to) + 1) AS avg_per_month
FROM sums
"""

RANGE_HABITS = f"""{_IN_RANGE}
SELECT request_id, span_days, shop_days, {_percent("shop_days", "span_days")} AS shop_day_pct,
    gross::DOUBLE / span_days AS spend_per_day,
    {_percent("weekend_spend", "gross")} AS weekend_pct,
    {_percent("late_items", "items")} AS late_night_pct
FROM sums
"""

RANGE_SHIPPING = f"""{_IN_RANGE}
SELECT request_id, shipping_paid, {_percent("free_items", "items")} AS free_shipping_pct FROM sums
"""

RANGE_PERSONA = f"""{_IN_RANGE}
SELECT request_id, {persona("items", "late_items", "gross", "refunded")} AS persona,
    100 * shop_days >= 30 * span_days AS frequent
FROM sums WHERE items > 0
"""

RANGE_KEPT_VS_REFUNDED = f"""{_IN_RANGE}
SELECT request_id, outcome, amount::{MONEY} AS amount, {_percent("amount", "gross")} AS pct
FROM (
    SELECT *, unnest(['Kept', 'Refunded']) AS outcome,
        unnest([gross - refunded, refunded]) AS amount
    FROM sums)
"""

RANGE_STREAKS = f"""{_IN_RANGE},
steps AS (
    SELECT *, local_date - lag(local_date) OVER (PARTITION BY request_id ORDER BY local_date) AS gap
    FROM (SELECT DISTINCT request_id, local_date FROM bought)
),
runs AS (
    SELECT request_id, run, count(*) AS days, max(gap) AS gap
    FROM (
        SELECT *,
            count(*) FILTER (gap > 1) OVER (PARTITION BY request_id ORDER BY local_date) AS run
        FROM steps)
    GROUP BY ALL
)
SELECT request_id, coalesce(max(days), 0)::INT AS longest_streak,
    coalesce(max(gap), 0)::INT AS longest_gap
FROM ranges LEFT JOIN runs USING (request_id) GROUP BY ALL
"""

RANGE_MONTHLY_TREND = f"""{_IN_RANGE}
SELECT request_id, month, {_SPEND}, count(DISTINCT order_key) AS orders
FROM months LEFT JOIN bought USING (request_id, month) GROUP BY ALL
"""

RANGE_SPENT_VS_REFUNDED = f"""{_IN_RANGE}
SELECT request_id, bucket, {money_sum("total")} AS spent, {money_sum("amount")} AS refunded
FROM (
    SELECT * FROM buckets
    UNION ALL BY NAME SELECT request_id, bucket, total FROM bought
    UNION ALL BY NAME SELECT request_id, bucket, amount FROM returned)
GROUP BY ALL
"""

RANGE_CATEGORY_TREND = f"""{_IN_RANGE}
SELECT request_id, category, bucket, row_no AS category_no, {_SPEND}
FROM categories JOIN buckets USING (request_id)
LEFT JOIN bought USING (request_id, category, bucket)
WHERE row_no <= 6 GROUP BY ALL
"""

RANGE_PEAKS = f"""{_IN_RANGE}
SELECT request_id, busiest_day, coalesce(d.spend, 0)::{MONEY} AS busiest_day_spend,
    best_month, m.spend AS best_month_spend
FROM (
    SELECT request_id, month AS best_month, {_SPEND}
    FROM months LEFT JOIN bought USING (request_id, month)
    GROUP BY 1, 2 QUALIFY {_row_no("spend DESC, best_month")} = 1
) m
LEFT JOIN (
    SELECT request_id, local_date AS busiest_day, {_SPEND}
    FROM bought GROUP BY 1, 2 QUALIFY {_row_no("sum(total) DESC, busiest_day")} = 1
) d USING (request_id)
"""

RANGE_CATEGORY_SPEND = f"{_IN_RANGE} SELECT * FROM categories"

RANGE_TOP_TWO_CATEGORIES = f"""{_IN_RANGE}
SELECT request_id, a.category AS first_category, a.spend AS first_spend,
    b.category AS second_category, b.spend AS second_spend,
    floor({ratio("(200 * (a.spend + b.spend)::DECIMAL(38,2) + gross) * 100", "200 * gross")})
        ::BIGINT AS share_pct
FROM sums JOIN categories a USING (request_id) JOIN categories b USING (request_id)
WHERE a.row_no = 1 AND b.row_no = 2
"""

RANGE_PAYMENT_MIX = f"""{_IN_RANGE}
SELECT *, {_row_no("items DESC, payment")} AS row_no,
    round(100 * max(items) OVER request / sum(items) OVER request)::INT AS top_share_pct
FROM (SELECT request_id, payment, count(*) AS items FROM bought GROUP BY ALL)
WINDOW request AS (PARTITION BY request_id) QUALIFY row_no <= 8
"""

RANGE_REFUND_REASONS = f"""{_IN_RANGE}
SELECT request_id, reason, count(*) AS refunds, {_row_no("count(*) DESC, reason")} AS row_no
FROM returned GROUP BY 1, 2 QUALIFY row_no <= 6
"""

RANGE_PRICE_BANDS = f"""{_IN_RANGE}
SELECT request_id, band_no,
    ['<$10', '$10–25', '$25–50', '$50–100', '$100–250', '$250+'][band_no] AS band,
    count(item_id) AS items
FROM (SELECT request_id, unnest(range(1, 7))::INT AS band_no FROM ranges)
LEFT JOIN (SELECT *, {BAND_NUMBER} AS band_no FROM bought) USING (request_id, band_no)
GROUP BY ALL
"""

RANGE_WEEKDAY_RHYTHM = f"""{_IN_RANGE}
SELECT request_id, weekday_no, strftime(DATE '2024-01-01' + weekday_no, '%a') AS weekday,
    {_SPEND}, count(item_id) AS items
FROM (SELECT request_id, unnest(range(7))::INT AS weekday_no FROM ranges)
LEFT JOIN (SELECT *, isodow(local_date) - 1 AS weekday_no FROM bought)
    USING (request_id, weekday_no)
GROUP BY ALL
"""

RANGE_HOURLY_RHYTHM = f"""{_IN_RANGE}
SELECT request_id, local_hour AS hour, count(item_id) AS items, {IS_LATE_NIGHT} AS is_late
FROM (SELECT request_id, unnest(range(24))::INT AS local_hour FROM ranges)
LEFT JOIN bought USING (request_id, local_hour)
GROUP BY ALL
"""

RANGE_CANCELLED_ITEMS = f"""
WITH lines AS (
    SELECT account_id, order_status, {to_local_time(instant("order_date"))}::DATE AS local_date
    FROM order_history
),
{_resolved_ranges_cte("lines WHERE order_status = 'Closed' AND local_date IS NOT NULL")}
SELECT request_id, date_from, date_to,
    count(*) FILTER (order_status = 'Cancelled' AND local_date BETWEEN date_from AND date_to)
        AS cancelled_items
FROM ranges JOIN lines USING (account_id) GROUP BY ALL
"""
