"""DuckDB reference SQL for the summaries returned by the ``loading`` jobs."""

from cartledger.queries.shared_sql import CLEAN_ITEMS, MONEY, PAID_REFUNDS, money_sum

_LOADED = f"""{CLEAN_ITEMS}, {PAID_REFUNDS},
loaded AS (
    SELECT account_id,
        (SELECT count(*) FROM kept WHERE account_id = a.account_id) AS items,
        (SELECT count(*) FROM kept_orders WHERE account_id = a.account_id) AS orders,
        (SELECT {money_sum("total")} FROM kept WHERE account_id = a.account_id) AS gross,
        (SELECT count(*) FROM paid WHERE account_id = a.account_id) AS refunds,
        (SELECT {money_sum("amount")} FROM paid WHERE account_id = a.account_id) AS refunded,
        (SELECT count(*) FROM latest ANTI JOIN kept USING (account_id, order_id)
            WHERE account_id = a.account_id) AS skipped
    FROM (SELECT account_id FROM order_history UNION SELECT account_id FROM refund_details) a
)"""

LOAD_WAREHOUSE = f"WITH {_LOADED} SELECT * FROM loaded"

RELOAD_ACCOUNTS = f"""
WITH {_LOADED},
stored_accounts AS (
    SELECT account_id FROM wh_orders
    UNION SELECT account_id FROM wh_items UNION SELECT account_id FROM wh_refunds
)
SELECT account_id,
    if(account_id IN (SELECT account_id FROM stored_accounts), 'replaced', 'added') AS action,
    orders, items, refunds, gross, refunded
FROM loaded SEMI JOIN order_history USING (account_id)
UNION ALL
SELECT account_id, 'kept',
    (SELECT count(*) FROM wh_orders WHERE account_id = a.account_id),
    (SELECT count(*) FROM wh_items WHERE account_id = a.account_id),
    (SELECT count(*) FROM wh_refunds WHERE account_id = a.account_id),
    (SELECT {money_sum("total")} FROM wh_items WHERE account_id = a.account_id),
    (SELECT {money_sum("amount")} FROM wh_refunds WHERE account_id = a.account_id)
FROM stored_accounts a ANTI JOIN order_history USING (account_id)
"""

REFRESH_DASHBOARDS = f"""
WITH {_LOADED}
SELECT account_id, date_from, date_to, items, orders, gross, refunded,
    (gross - refunded)::{MONEY} AS net,
    (SELECT category FROM clean_items WHERE account_id = a.account_id
        GROUP BY category ORDER BY sum(total) DESC, category LIMIT 1) AS top_category,
    (SELECT payment FROM clean_items WHERE account_id = a.account_id
        GROUP BY payment ORDER BY count(*) DESC, payment LIMIT 1) AS top_payment,
    (SELECT reason FROM paid WHERE account_id = a.account_id
        GROUP BY reason ORDER BY count(*) DESC, reason LIMIT 1) AS top_reason
FROM loaded a
JOIN (
    SELECT account_id, min(local_date) AS date_from, max(local_date) AS date_to
    FROM kept GROUP BY ALL
) USING (account_id)
"""
