"""Explicit schemas for the input tables, so reads never need a schema inference scan."""

SCHEMAS = {
    # Staged export rows, with the string fields that the load uses.
    "order_history": """
        line_id bigint, account_id bigint, order_id string, order_status string,
        order_date string, total_amount string, original_quantity string, product_code string,
        product_name string, payment_method_type string, shipping_charge string
    """,
    "refund_details": """
        account_id bigint, order_id string, refund_date string, creation_date string,
        refund_amount string, payment_status string, disbursement_type string,
        reversal_reason string
    """,
    # Uploaded files that have not been parsed yet.
    "export_files": """
        file_id bigint, account_id bigint, file_path string, received_at timestamp_ltz,
        file_text string
    """,
    # Warehouse tables. The first column of each table is its primary key.
    "wh_orders": "order_key bigint, account_id bigint, order_date date",
    "wh_items": """
        item_id bigint, account_id bigint, order_key bigint, ts timestamp_ltz, local_date date,
        local_hour int, total decimal(18,2), quantity int, category string, payment string,
        shipping_charge decimal(18,2)
    """,
    "wh_refunds": """
        refund_id bigint, account_id bigint, order_key bigint, amount decimal(18,2),
        reason string, refund_date date
    """,
    # Settings and requests.
    "range_requests": "request_id bigint, account_id bigint, date_from date, date_to date",
    "accounts": "account_id bigint, time_zone string, segment string",
    "category_rules": "rule_no bigint, category string, name_regex string",
    "product_labels": "product_code string, product_name string, category string, labeled_on date",
}
