"""DuckDB reference SQL for the exact (non-approximate) ``insights`` queries."""

from cartledger.queries.shared_sql import (
    BAND_NUMBER,
    CLEAN_ITEMS,
    DATED_REFUNDS,
    IS_LATE_NIGHT,
    VALID_LINES,
    PAID_REFUNDS,
    STORED_ORDERS,
    money_sum,
    persona,
    ratio,
    rounded_ratio,
    to_local_time,
)

TRAILING_YEAR_TREND = f"""
WITH {DATED_REFUNDS},
months AS (
    SELECT account_id, unnest(generate_series(
        date_trunc('month', min(local_date)), max(local_date)::TIMESTAMP, INTERVAL 1 MONTH
    )) AS start
    FROM wh_items GROUP BY account_id
),
bought AS (
    SELECT m.account_id, start, {money_sum("total")} AS gross, count(DISTINCT order_key) AS orders
    FROM months m LEFT JOIN wh_items i ON i.account_id = m.account_id
        AND date_diff('month', local_date, start) BETWEEN 0 AND 11
    GROUP BY ALL
),
returned AS (
    SELECT m.account_id, start, {money_sum("amount")} AS refunded
    FROM months m LEFT JOIN dated_refunds r ON r.account_id = m.account_id
        AND date_diff('month', order_date, start) BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT account_id, strftime(start, '%Y-%m') AS month, gross, orders, refunded,
    {ratio("100 * refunded", "gross", "0")} AS refund_pct
FROM bought JOIN returned USING (account_id, start)
"""

PERSONA_MIGRATION = f"""
WITH {DATED_REFUNDS},
personas AS (
    SELECT account_id, y, {persona("items", "late", "spend", "coalesce(refunded, 0)")} AS persona
    FROM (
        SELECT account_id, year(local_date) AS y, count(*) AS items, count_if({IS_LATE_NIGHT}) AS late,
            sum(total) AS spend
        FROM wh_items GROUP BY ALL)
    LEFT JOIN (
        SELECT account_id, year(order_date) AS y, sum(amount) AS refunded
        FROM dated_refunds GROUP BY ALL
    ) USING (account_id, y)
)
SELECT p.y::VARCHAR AS year, p.persona, coalesce(b.persona, 'Inactive') AS previous_persona,
    count(*) AS accounts
FROM personas p LEFT JOIN personas b ON b.account_id = p.account_id AND b.y = p.y - 1
GROUP BY ALL
"""

SEGMENT_SCORECARD = f"""
WITH {STORED_ORDERS}
SELECT segment, year, count(*) AS accounts, sum(n)::BIGINT AS orders,
    {money_sum("spent")} AS gross, {money_sum("back")} AS refunded,
    {ratio("sum(spent)", "sum(n)")} AS avg_order_value,
    {ratio("100 * sum(back)", "sum(spent)")} AS refund_pct,
    median((spent - back)::DOUBLE) AS median_account_net
FROM (
    SELECT account_id, coalesce(segment, 'Unknown') AS segment, strftime(order_date, '%Y') AS year,
        count(*) AS n, sum(order_total) AS spent, sum(refunded) AS back
    FROM stored_orders LEFT JOIN accounts USING (account_id) GROUP BY ALL)
GROUP BY 1, 2
"""

REFUND_DELAYS = f"""
SELECT reason, count(*) AS refunds, {money_sum("amount")} AS amount, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
    list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days, max(days) AS max_days,
    count(*) FILTER (date_diff('month', order_date, refund_date) > 0) AS later_month
FROM (
    SELECT reason, amount, order_date, refund_date, (refund_date - order_date)::INT AS days
    FROM wh_refunds JOIN wh_orders USING (order_key))
GROUP BY reason
"""

CATEGORY_REFUNDS_FROM_EXPORTS = f"""
WITH {CLEAN_ITEMS}, {PAID_REFUNDS}
SELECT strftime(o.order_date, '%Y') AS year, category, count(*) AS items,
    {money_sum("total")} AS spend,
    sum({ratio("refunded::DOUBLE * total", "gross", "0")}) AS refunded_est,
    {ratio("100 * refunded_est", "spend")} AS refund_pct_est
FROM clean_items JOIN kept_orders o USING (account_id, order_id)
LEFT JOIN (SELECT account_id, order_id, sum(amount) AS refunded FROM paid GROUP BY ALL)
    USING (account_id, order_id)
GROUP BY 1, 2
"""

LATE_NIGHT_BY_HOME_ZONE = f"""
WITH {VALID_LINES},
homes AS (
    SELECT * FROM accounts
    WHERE time_zone IN (SELECT name FROM pg_timezone_names() WHERE name NOT LIKE 'SystemV/%')
        AND (time_zone LIKE '%/%' OR time_zone = 'UTC')
),
clocks AS (
    SELECT account_id, local_date, local_hour, coalesce(time_zone, 'America/Detroit') AS home,
        {to_local_time("ts", "home")} AS home_clock
    FROM kept LEFT JOIN homes USING (account_id)
)
SELECT account_id, home AS time_zone, count(*) AS items,
    count(*) FILTER (hour(home_clock) NOT BETWEEN 4 AND 21) AS late_home,
    count(*) FILTER ({IS_LATE_NIGHT}) AS late_default,
    count(*) FILTER (home_clock::DATE <> local_date) AS date_shifted,
    {rounded_ratio("100 * late_home", "items", 1)} AS late_night_pct
FROM clocks GROUP BY 1, 2
"""

DAILY_ROLLUP = f"""
SELECT local_date, local_hour, category, payment, {BAND_NUMBER} AS band_no, count(*) AS items,
    count(*) FILTER (shipping_charge <= 0) AS free_items, {money_sum("total")} AS spend,
    {money_sum("shipping_charge")} AS shipping
FROM wh_items GROUP BY ALL
"""
