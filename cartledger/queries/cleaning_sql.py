"""DuckDB reference SQL for the ``cleaning`` queries."""

from cartledger.queries.shared_sql import (
    CLEAN_ITEMS,
    VALID_LINES,
    LATEST_BATCHES,
    MONEY,
    PAID_REFUNDS,
    PAYMENT,
    number,
    ratio,
    rule_matches,
)

CLEAN_ORDER_LINES = f"""
WITH {CLEAN_ITEMS}
SELECT line_id, account_id, ts,
    replace(strftime(clock, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        || printf('-%02d:00', date_diff('hour', clock, ts)) AS local_ts,
    local_date, local_hour, total,
    trunc(coalesce(nullif({number("original_quantity")}, 0), 1))::INT AS quantity,
    category, payment,
    round(coalesce({number("shipping_charge")}, 0), 2)::{MONEY} AS shipping_charge
FROM clean_items
"""

CATEGORIZE_PRODUCTS = f"""
WITH {rule_matches("order_history")}
SELECT line_id, rule_no, coalesce(category, 'Other') AS category
FROM order_history LEFT JOIN winners ON name = coalesce(product_name, '')
"""

NORMALIZE_PAYMENTS = f"SELECT line_id, {PAYMENT} AS payment FROM order_history"

ANONYMIZE_ORDERS = f"""
WITH {VALID_LINES}
SELECT row_number() OVER (ORDER BY first_line_id) - 1 AS order_key,
    account_id, first_line_id, order_date, n_items, order_total
FROM kept_orders
"""

REJECTED_ORDER_LINES = f"""
WITH {VALID_LINES}
SELECT line_id, account_id,
    CASE WHEN order_status = 'Cancelled' THEN 'cancelled'
        WHEN order_status IS DISTINCT FROM 'Closed' THEN 'not_closed'
        WHEN coalesce(order_date, '') IN ('', 'Not Available') THEN 'missing_date'
        ELSE 'bad_date' END AS reason,
    total
FROM lines WHERE line_id NOT IN (SELECT line_id FROM kept)
"""

DEDUPE_REFUND_BATCHES = f"WITH {LATEST_BATCHES} SELECT * EXCLUDE (claimed) FROM latest"

CLEAN_REFUNDS = f"""
WITH {VALID_LINES}, {PAID_REFUNDS}
SELECT account_id, order_id, amount, reason, paid_on AS refund_date FROM paid
"""

UNMATCHED_REFUNDS = f"""
WITH {VALID_LINES}, {LATEST_BATCHES}
SELECT account_id, order_id, coalesce(cause, 'unknown_order') AS cause,
    count(*) AS refunds, round(sum(claimed), 2)::{MONEY} AS amount
FROM latest
ANTI JOIN kept USING (account_id, order_id)
LEFT JOIN (SELECT DISTINCT account_id, order_id, 'order_not_loaded' AS cause FROM lines)
    USING (account_id, order_id)
GROUP BY ALL
"""

REFUND_OVERSTATEMENT = f"""
WITH {VALID_LINES}, {PAID_REFUNDS},
steps AS (
    SELECT account_id, naive::{MONEY} AS naive, deduped::{MONEY} AS deduped,
        coalesce(matched, 0)::{MONEY} AS matched, coalesce(capped, 0)::{MONEY} AS capped
    FROM (SELECT account_id, sum(round(claimed, 2)) AS naive FROM completed GROUP BY ALL)
    JOIN (SELECT account_id, sum(round(claimed, 2)) AS deduped FROM latest GROUP BY ALL)
        USING (account_id)
    LEFT JOIN (
        SELECT account_id, sum(round(claimed, 2)) AS matched, sum(amount) AS capped
        FROM paid GROUP BY ALL
    ) USING (account_id)
)
SELECT *, {ratio("100 * (naive - capped)", "capped")} AS overstated_pct FROM steps
"""
