"""DuckDB reference SQL for the ``quality`` queries."""

from collections.abc import Callable

from cartledger.queries.shared_sql import (
    MONEY,
    STORED_ORDERS,
    instant,
    money_sum,
    number,
    rule_matches,
)


def _constraint_check_sql(name: str, table: str, violation_clause: str) -> str:
    return f"""
SELECT '{name}' AS rule_name, '{table}' AS table_name, (SELECT count(*) FROM {table}) AS checked,
    (SELECT count(*) FROM (SELECT 1 FROM {table} t {violation_clause})) AS violations
"""


_KEYS = {"wh_orders": "order_key", "wh_items": "item_id", "wh_refunds": "refund_id"}
_FILLED = "WHERE COLUMNS(*) IS NOT NULL"
_FIRST_DAY = "(SELECT min(local_date) FROM wh_items WHERE order_key = t.order_key)"

CHECK_WAREHOUSE_CONSTRAINTS = "UNION ALL".join(
    [
        *(
            _constraint_check_sql(
                "null_value", t, f"EXCEPT ALL SELECT 1 FROM {t} {_FILLED}"
            )
            for t in _KEYS
        ),
        *(
            _constraint_check_sql(
                "repeated_key", t, f"GROUP BY {k} HAVING count(*) > 1"
            )
            for t, k in _KEYS.items()
        ),
        _constraint_check_sql(
            "unknown_order", "wh_items", "ANTI JOIN wh_orders USING (order_key)"
        ),
        _constraint_check_sql(
            "unknown_order", "wh_refunds", "ANTI JOIN wh_orders USING (order_key)"
        ),
        _constraint_check_sql(
            "hour_range", "wh_items", "WHERE local_hour NOT BETWEEN 0 AND 23"
        ),
        _constraint_check_sql(
            "no_items", "wh_orders", "ANTI JOIN wh_items USING (order_key)"
        ),
        _constraint_check_sql(
            "wrong_order_date", "wh_orders", f"WHERE order_date <> {_FIRST_DAY}"
        ),
    ]
)

AUDIT_PRIVACY = r"""
SELECT 'wh_items' AS table_name, item_id AS row_id, 'payment_digits' AS finding, account_id
FROM wh_items WHERE regexp_matches(payment, '\p{Nd}')
UNION ALL
SELECT 'wh_items', item_id, 'unknown_category', account_id
FROM wh_items ANTI JOIN category_rules USING (category) WHERE category <> 'Other'
UNION ALL
SELECT 'wh_refunds', refund_id, 'order_id_in_reason', account_id
FROM wh_refunds WHERE regexp_matches(reason, '\d{3}-\d{7}-\d{7}')
UNION ALL
SELECT 'wh_refunds', refund_id, 'mail_in_reason', account_id
FROM wh_refunds WHERE regexp_matches(reason, '[[:alnum:]]@[[:alnum:]]')
"""

OVER_REFUNDED_ORDERS = f"""
WITH {STORED_ORDERS}
SELECT order_key, order_total, refunded, refunds, (refunded - order_total)::{MONEY} AS excess
FROM item_sums JOIN refund_sums USING (order_key) WHERE excess > 0.01 + 0.005 * refunds
"""

RECONCILE_YEARLY_SPEND = f"""
WITH dated AS (
    SELECT i.account_id, total, strftime(local_date, '%Y') AS item_year,
        strftime(order_date, '%Y') AS order_year
    FROM wh_items i LEFT JOIN wh_orders USING (order_key)
),
years AS (
    SELECT account_id, item_year AS year FROM dated
    UNION SELECT account_id, order_year FROM dated WHERE order_year IS NOT NULL
)
SELECT account_id, year,
    {money_sum("total", "item_year = year")} AS by_item_date,
    {money_sum("total", "order_year = year")} AS by_order_date,
    {money_sum("total", "order_year = year AND item_year <> year")} AS moved_in,
    {money_sum("total", "item_year = year AND order_year <> year")} AS moved_out,
    {money_sum("total", "item_year = year AND order_year IS NULL")} AS without_order
FROM years JOIN dated USING (account_id) GROUP BY ALL
"""


def _field_counts(table: str, field: str, parser: Callable[[str], str]) -> str:
    return f"""
SELECT '{table}' AS table_name, '{field}' AS field_name,
    count(*) FILTER (is_read) AS readable, count(*) FILTER (is_blank) AS missing,
    count(*) FILTER (NOT is_read AND NOT is_blank) AS malformed,
    count(DISTINCT account_id) FILTER (NOT is_read AND NOT is_blank) AS accounts_affected
FROM (
    SELECT account_id, {parser(field)} IS NOT NULL AS is_read,
        coalesce({field}, '') IN ('', 'Not Available') AS is_blank
    FROM {table})
"""


DEFAULTED_FIELD_COUNTS = "UNION ALL".join(
    [
        _field_counts("order_history", "order_date", instant),
        _field_counts("order_history", "total_amount", number),
        _field_counts("order_history", "original_quantity", number),
        _field_counts("order_history", "shipping_charge", number),
        _field_counts("refund_details", "creation_date", instant),
        _field_counts("refund_details", "refund_date", instant),
        _field_counts("refund_details", "refund_amount", number),
    ]
)

LINK_OVERLAPPING_EXPORTS = """
WITH RECURSIVE
named AS (SELECT DISTINCT account_id, order_id FROM order_history WHERE order_id <> ''),
links AS (
    SELECT DISTINCT a.account_id AS source, b.account_id AS sink
    FROM named a JOIN named b USING (order_id)
),
reach(account_id, reached) AS (
    SELECT DISTINCT account_id, account_id FROM order_history
    UNION SELECT account_id, sink FROM reach JOIN links ON source = reached
),
members AS (SELECT account_id, min(reached) AS group_id FROM reach GROUP BY ALL),
held AS (
    SELECT group_id, order_id, count(*) AS holders
    FROM members JOIN named USING (account_id) GROUP BY ALL
)
SELECT account_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM held WHERE group_id = m.group_id) AS group_orders,
    (SELECT count(*) FROM held WHERE group_id = m.group_id AND holders > 1) AS shared_orders
FROM members m
"""

CATEGORY_RULE_COVERAGE = f"""
WITH {rule_matches("order_history")},
contests AS (
    SELECT m.rule_no, w.rule_no AS winner
    FROM order_history JOIN matches m ON m.name = coalesce(product_name, '')
    JOIN winners w USING (name)
)
SELECT r.rule_no, category, count(winner) AS matched,
    count(*) FILTER (winner = r.rule_no) AS won, count(*) FILTER (winner <> r.rule_no) AS shadowed,
    (SELECT winner FROM contests WHERE rule_no = r.rule_no AND winner <> rule_no
        GROUP BY winner ORDER BY count(*) DESC, winner LIMIT 1) AS top_shadow_rule
FROM category_rules r LEFT JOIN contests USING (rule_no) GROUP BY 1, 2
"""

CATEGORY_RULE_ACCURACY = f"""
WITH {rule_matches("product_labels")}
SELECT l.category AS labeled_category, coalesce(w.category, 'Other') AS rule_category,
    count(*) AS labels, 100 * count(*) / sum(count(*)) OVER (PARTITION BY l.category) AS share_pct
FROM product_labels l LEFT JOIN winners w ON name = product_name
WHERE product_name IS NOT NULL AND l.category IS NOT NULL GROUP BY 1, 2
"""

UNCATEGORIZED_TERMS = rf"""
WITH {rule_matches("order_history")}
SELECT term, count(DISTINCT line_id) AS line_count, count(DISTINCT product_name) AS name_count,
    row_number() OVER (ORDER BY line_count DESC, term)::INT AS row_no
FROM (
    SELECT line_id, product_name, unnest(regexp_extract_all(lower(product_name), '\pL+')) AS term
    FROM order_history ANTI JOIN winners ON name = product_name)
WHERE length(term) >= 3 GROUP BY term QUALIFY row_no <= 100
"""
