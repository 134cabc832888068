"""DuckDB SQL equivalents of the ``reporting`` queries."""

from cartledger.queries.shared_sql import (
    IS_LATE_NIGHT,
    MONEY,
    STORED_ORDERS,
    as_single_account,
    money_sum,
    ratio,
    rounded_ratio,
)

_SPEND = f"{money_sum('total')} AS spend"


def _row_no(order_by: str) -> str:
    return f"row_number() OVER (PARTITION BY account_id ORDER BY {order_by})::INT AS row_no"


ORDER_TOTALS = f"WITH {STORED_ORDERS} SELECT * FROM stored_orders"

_SHARES = f"""{STORED_ORDERS},
shares AS (
    SELECT i.*, {ratio("refunded::DOUBLE * total", "order_total", "0")} AS refunded_share,
        {ratio("(order_total - refunded)::DOUBLE * total", "order_total", "total")} AS net_cost
    FROM wh_items i LEFT JOIN stored_orders USING (order_key)
)"""

ITEM_REFUND_SHARES = f"""
WITH {_SHARES} SELECT item_id, order_key, category, total, refunded_share, net_cost FROM shares
"""

TOTALS = f"""
SELECT account_id, gross_spend, refunded, (gross_spend - refunded)::{MONEY} AS net_spend,
    coalesce(orders, 0) AS orders, coalesce(items, 0) AS items,
    {rounded_ratio("gross_spend", "orders", 2)} AS avg_order_value,
    {rounded_ratio("100 * refunded", "gross_spend", 1)} AS refund_rate_pct
FROM (
    SELECT account_id, {money_sum("total")} AS gross_spend,
        count(DISTINCT order_key) AS orders, count(*) AS items
    FROM wh_items GROUP BY ALL
)
FULL JOIN (SELECT account_id, {money_sum("amount")} AS refunded FROM wh_refunds GROUP BY ALL)
USING (account_id)
"""

YEARLY_SPEND_VS_REFUND = f"""
WITH {STORED_ORDERS}
SELECT account_id, strftime(order_date, '%Y') AS year, {money_sum("order_total")} AS spend,
    {money_sum("refunded")} AS refunded, count(*) AS orders
FROM stored_orders GROUP BY ALL
"""

MONTHLY_SPEND = f"""
SELECT account_id, strftime(local_date, '%Y-%m') AS month, {_SPEND},
    count(DISTINCT order_key) AS orders, count(*) AS items
FROM wh_items GROUP BY ALL
"""

CATEGORY_SPEND = f"""
SELECT *, {rounded_ratio("spend", "items", 2)} AS avg_item, {_row_no("spend DESC, category")}
FROM (SELECT account_id, category, {_SPEND}, count(*) AS items FROM wh_items GROUP BY ALL)
"""

DAY_OF_WEEK = f"""
SELECT account_id, strftime(local_date, '%a') AS weekday, {_SPEND}, count(*) AS items,
    {_row_no("min(dayofweek(local_date))")}
FROM wh_items GROUP BY 1, 2
"""

HOURLY_ITEMS = f"""
SELECT account_id, local_hour AS hour, count(*) AS items, {_SPEND} FROM wh_items GROUP BY ALL
"""

LATE_NIGHT_SHARE = f"""
SELECT account_id, {rounded_ratio(f"100 * count_if({IS_LATE_NIGHT})", "count(*)", 1)} AS late_night_pct
FROM wh_items GROUP BY account_id
"""

REFUND_REASONS = f"""
SELECT account_id, reason, count(*) AS refunds, {money_sum("amount")} AS amount,
    {_row_no("count(*) DESC, reason")}
FROM wh_refunds GROUP BY 1, 2
"""

PAYMENT_MIX = f"""
SELECT account_id, payment, count(*) AS items, {_SPEND}, {_row_no("count(*) DESC, payment")}
FROM wh_items GROUP BY 1, 2
"""

PRICE_BANDS = f"""
SELECT account_id,
    ['<$10', '$10-25', '$25-50', '$50-100', '$100-250', '$250+']
        [1 + len([edge FOR edge IN [10, 25, 50, 100, 250] IF edge <= total])] AS band,
    count(*) AS items, {_row_no("max(total)")}
FROM wh_items GROUP BY 1, 2
"""

TOP_SPEND_DAYS = f"""
SELECT account_id, local_date AS date, {_SPEND}, count(*) AS items,
    {_row_no("sum(total) DESC, local_date")}
FROM wh_items GROUP BY 1, 2 QUALIFY row_no <= 10
"""

# Round off floating-point error first so that it cannot affect tie-breaking.
REFUND_RATE_BY_CATEGORY = f"""
WITH {_SHARES}
SELECT *, {_row_no("refund_pct_est DESC NULLS LAST, category")}
FROM (
    SELECT account_id, category, {_SPEND},
        round(sum(refunded_share)::DECIMAL(28,7), 2)::{MONEY} AS refunded_est,
        round({ratio("100 * sum(refunded_share)", "sum(total)")}::DECIMAL(28,7), 1)::DECIMAL(18,1)
            AS refund_pct_est
    FROM shares GROUP BY 1, 2
)
"""


def _unpivot_report_sql(
    name: str, query: str, label: str | None = None, ranked: bool = True
) -> str:
    """Build SQL that runs a report on all accounts combined and unpivots its measures to rows."""
    query = as_single_account(query)
    label_expr = f'"{label}"' if label else "''"
    row_no = "" if ranked else f", {_row_no(label_expr)}"
    excluded_cols = f"account_id, {label_expr}" if label else "account_id"
    return f"""
SELECT '{name}' AS report, row_no, label, measure, value::{MONEY} AS value
FROM (SELECT {label_expr}::VARCHAR AS label, * EXCLUDE ({excluded_cols}){row_no} FROM ({query}))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (label, row_no))))
"""


# Unlike per-account reports, warehouse-wide reports return these rows even for empty input.
_EMPTY_WAREHOUSE = """
SELECT if(measure = 'late_night_pct', 'late_night_share', 'totals'), 1, '', measure,
    if(measure IN ('orders', 'items'), 0, NULL)
FROM unnest(['gross_spend', 'refunded', 'net_spend', 'orders', 'items', 'avg_order_value',
    'refund_rate_pct', 'late_night_pct']) AS measures(measure)
WHERE NOT EXISTS (FROM wh_items) AND (measure = 'late_night_pct' OR NOT EXISTS (FROM wh_refunds))
"""

RUN_NAMED_REPORTS = "UNION ALL".join(
    [
        _unpivot_report_sql("totals", TOTALS, ranked=False),
        _unpivot_report_sql(
            "yearly_spend_vs_refund", YEARLY_SPEND_VS_REFUND, "year", ranked=False
        ),
        _unpivot_report_sql("monthly_spend", MONTHLY_SPEND, "month", ranked=False),
        _unpivot_report_sql("category_spend", CATEGORY_SPEND, "category"),
        _unpivot_report_sql("day_of_week", DAY_OF_WEEK, "weekday"),
        _unpivot_report_sql("hourly_items", HOURLY_ITEMS, "hour", ranked=False),
        _unpivot_report_sql("late_night_share", LATE_NIGHT_SHARE, ranked=False),
        _unpivot_report_sql("refund_reasons", REFUND_REASONS, "reason"),
        _unpivot_report_sql("payment_mix", PAYMENT_MIX, "payment"),
        _unpivot_report_sql("price_bands", PRICE_BANDS, "band"),
        _unpivot_report_sql("top_spend_days", TOP_SPEND_DAYS, "date"),
        _unpivot_report_sql(
            "refund_rate_by_category", REFUND_RATE_BY_CATEGORY, "category"
        ),
        _EMPTY_WAREHOUSE,
    ]
)
