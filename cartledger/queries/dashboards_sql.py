"""DuckDB reference SQL for the results of the ``dashboards`` jobs."""

from cartledger.queries import ranges_sql
from cartledger.queries.shared_sql import as_single_account

EXPORT_DASHBOARD_DATA = """
WITH entries AS (
    SELECT account_id, 'item' AS kind, order_key, total AS amount, category AS name, local_date,
        local_hour, payment, shipping_charge,
        row_number() OVER (PARTITION BY account_id ORDER BY local_date, item_id) - 1 AS seq
    FROM wh_items
    UNION ALL BY NAME
    SELECT account_id, 'refund' AS kind, order_key, amount, reason AS name,
        row_number() OVER (PARTITION BY account_id ORDER BY refund_id) - 1 AS seq
    FROM wh_refunds
),
names AS (
    SELECT account_id, kind, name,
        (rank() OVER (PARTITION BY account_id, kind ORDER BY min(seq)) - 1)::INT AS name_idx
    FROM entries GROUP BY 1, 2, 3
),
payments AS (
    SELECT account_id, payment,
        (rank() OVER (PARTITION BY account_id ORDER BY min(seq)) - 1)::INT AS pay_idx
    FROM entries WHERE kind = 'item' GROUP BY 1, 2
)
SELECT account_id, kind, seq, order_key, amount, name_idx, name, local_date, local_hour, pay_idx,
    payment, shipping_charge
FROM entries JOIN names USING (account_id, kind, name)
LEFT JOIN payments USING (account_id, payment)
"""

BUILD_REQUESTED_DASHBOARDS = f"""
SELECT request_id, date_from, date_to, gross, refunded, net, orders, items, refund_pct,
    late_night_pct, shop_day_pct, longest_streak, longest_gap, busiest_day, best_month, persona,
    free_shipping_pct, category AS top_category, payment AS top_payment
FROM ({ranges_sql.RANGE_KPIS})
JOIN ({ranges_sql.RANGE_HABITS}) USING (request_id)
JOIN ({ranges_sql.RANGE_STREAKS}) USING (request_id)
JOIN ({ranges_sql.RANGE_PEAKS}) USING (request_id)
JOIN ({ranges_sql.RANGE_SHIPPING}) USING (request_id)
LEFT JOIN ({ranges_sql.RANGE_PERSONA}) USING (request_id)
LEFT JOIN (SELECT request_id, category FROM ({ranges_sql.RANGE_CATEGORY_SPEND}) WHERE row_no = 1)
    USING (request_id)
LEFT JOIN (SELECT request_id, payment FROM ({ranges_sql.RANGE_PAYMENT_MIX}) WHERE row_no = 1)
    USING (request_id)
"""

BUILD_PRESET_DASHBOARDS = f"""
WITH range_requests AS (
    SELECT *, row_number() OVER (ORDER BY account_id, row_no) AS request_id
    FROM ({ranges_sql.DATE_PRESETS})
)
SELECT account_id, preset, figures.* EXCLUDE (request_id)
FROM ({BUILD_REQUESTED_DASHBOARDS}) figures JOIN range_requests USING (request_id)
"""

BUILD_WAREHOUSE_DASHBOARD = f"""
SELECT * EXCLUDE (account_id) FROM ({as_single_account(BUILD_PRESET_DASHBOARDS)})
"""
