"""Small test tables that consist mostly of edge cases.

All data is synthetic, including the card numbers, order ids and email addresses.
Values are sampled from short lists so that ties, duplicates and zero sums occur frequently.
"""

from __future__ import annotations

import csv
import io
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from random import Random

from cartledger.operators.export_files import ORDER_FILE, REFUND_FILE, FileKind
from tests.support import write_rows

CATEGORY_RULES = [
    {"rule_no": 30, "category": "Pantry", "name_regex": r"jam\b|bean[s]?\b|crème"},
    {"rule_no": -4, "category": "Gadgets", "name_regex": r"led\b|e-reader|hub\b"},
    {"rule_no": 7, "category": "Animal Care", "name_regex": r"\bfish\b|\bpony\b"},
    {"rule_no": 8, "category": "Pantry", "name_regex": "tuna fish"},
    {"rule_no": 99, "category": "Unused", "name_regex": "no such words"},
]
PRODUCT_NAMES = [
    *(
        None,
        "",
        "JAM",
        "Jamón",
        "jam_jar",
        "Crème\nLED hub",
        'Beans, 14" can',
        "CRÈME pot",
    ),
    *(
        "Tuna Fish",
        "Goldfish bowl",
        "éfish net",
        "Grilled\\pony",
        "Plain box of things",
        "限定品 box",
    ),
]
VALID_TIMESTAMPS = [
    *(
        "2023-03-12T06:59:59Z",
        "2023-03-12T07:00:00Z",
        "2023-11-05T05:30:00Z",
        "2024-02-29",
    ),
    *(
        "2023-11-05T06:30:00.25Z",
        "2024-01-01T04:59:59.999999",
        "2024-01-01 05:00:00+00:00",
    ),
    *("2023-03-13T23:10:00-18:00", "2023-03-15T01:00:00+05:30"),
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "Not Available",
    "2023",
    "2023-02-30",
    "03/12/2023 10:00",
    " 2023-03-12",
]
AMOUNTS = [
    *(
        "10",
        "10.005",
        "-10.005",
        "0.004999",
        "0.0049995",
        "33.333",
        " 5.5 ",
        "1.25E1",
        "5e-1",
    ),
    *("+7.", ".5", "0", "-10", "250", "1e9", "$12.5", "1,012.50", " ", "", None),
]
RAW_PAYMENT_METHODS = [
    *(
        None,
        "",
        "1234",
        "Norvia - 0001",
        "Zephra-12 and Gift Certificate/Card",
        "A and  and B",
    ),
    *("\tNorvia - ٣٦ and Norvia 7", "Pell-Marrow - 9 and 5", "b and a and B and and c"),
]
REFUND_REASONS = [
    "Broken",
    "broken",
    "Broken ",
    "Late",
    "Größe",
    "Gift",
    "Twice",
    "Small",
    "</script>",
]
REASONS_WITH_PII = [
    "see 123-1234567-1234567",
    "ask a@b.example about 123-1234567-1234567",
    "a @ b",
]
TOTALS = [
    "-10",
    "0",
    "0",
    "9.99",
    "10",
    "10",
    "24.99",
    "25",
    "50",
    "100",
    "249.99",
    "250",
]
WAREHOUSE_PAYMENT_METHODS = [
    "Norvia",
    "norvia",
    "Gift Card + Norvia",
    "Zephra ٣",
    "Zephra - 12",
    *"ABCDEÉ",
]
CATEGORIES = [
    "Pantry",
    "Gadgets",
    "Animal Care",
    "Other",
    "pantry",
    'Jam "jar"',
    "Ａ",
    "𝐀",
]
DATES = [
    start + timedelta(days=offset)
    for start in (
        date(2021, 5, 30),
        date(2022, 12, 29),
        date(2023, 2, 27),
        date(2024, 2, 26),
    )
    for offset in range(4)
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    items = [_make_item(rng, index) for index in range(400)]
    items[0]["total"] = Decimal(10**12)
    tables = {
        "category_rules": CATEGORY_RULES,
        "order_history": [_make_order_line(rng, index) for index in range(500)],
        "refund_details": [_make_refund_attempt(rng) for _ in range(250)] * 2,
        "export_files": _make_export_files(rng),
        "wh_items": items,
        "wh_orders": [_make_order(rng, order_key) for order_key in range(5, 140)],
        "wh_refunds": [_make_refund(rng, index) for index in range(150)],
        "range_requests": [_make_request(rng, index) for index in range(160)],
        "accounts": _make_accounts(rng),
        "product_labels": [_make_product_label(rng) for _ in range(80)],
    }
    for name, rows in tables.items():
        write_rows(output_dir, name, rng.sample(rows, len(rows)))
    return str(output_dir)


def render_csv(
    kind: FileKind, rows: list[dict], headers: list[str] | None = None, **csv_options
) -> str:
    headers = list(kind.headers) if headers is None else headers
    buffer = io.StringIO()
    records = (
        [row.get(name.lower().replace(" ", "_")) for name in headers] for row in rows
    )
    csv.writer(buffer, **csv_options).writerows([headers, *records])
    return buffer.getvalue()


def _random_account_id(rng: Random) -> int:
    return rng.choice([1, rng.randrange(-1, 9), rng.randrange(9, 30)])


def _random_order_id(rng: Random, account_id: int) -> str | None:
    return rng.choice(
        [None, "", f"own-{account_id}", f"own-{account_id} ", f"pair-{account_id // 2}"]
    )


def _make_order_line(rng: Random, index: int) -> dict:
    account_id = _random_account_id(rng)
    return {
        "line_id": (index - 50) * 2**33,
        "account_id": account_id,
        "order_id": _random_order_id(rng, account_id),
        "order_status": rng.choice(
            [*["Closed"] * 8, "Cancelled", "Cancelled", "Closed ", None]
        ),
        "order_date": rng.choice(VALID_TIMESTAMPS * 3 + INVALID_TIMESTAMPS),
        "total_amount": rng.choice(AMOUNTS),
        "shipping_charge": rng.choice([*AMOUNTS, "FREE"]),
        "original_quantity": rng.choice(
            [None, "0", "0.5", "2.75", "-1.5", "3", "1e-7", "x"]
        ),
        "product_code": rng.choice([None, "", "A", "a", "B"]),
        "product_name": rng.choice(PRODUCT_NAMES),
        "payment_method_type": rng.choice(RAW_PAYMENT_METHODS),
    }


def _make_refund_attempt(rng: Random) -> dict:
    account_id = _random_account_id(rng) + rng.choice([0, 0, 0, 10])
    timestamps = [
        "2023-04-01T10:00:00Z",
        "2023-04-01T10:00:00.000Z",
        "2023-04-02T01:00:00.000Z",
    ]
    return {
        "account_id": account_id,
        "order_id": _random_order_id(rng, account_id),
        "refund_date": rng.choice([None, "", "2023", timestamps[2]]),
        "creation_date": rng.choice([None, "", "Not Available", *timestamps]),
        "refund_amount": rng.choice(AMOUNTS),
        "payment_status": rng.choice(
            [*["Completed"] * 8, "Pending", "completed", None]
        ),
        "disbursement_type": rng.choice([*["Refund"] * 8, "Credit", None]),
        "reversal_reason": rng.choice([None, "", " ", *REFUND_REASONS]),
    }


def _make_export_files(rng: Random) -> list[dict]:
    def generate_csv(kind: FileKind) -> str:
        headers = rng.sample([*kind.headers, "Shipping Address"], len(kind.headers) + 1)
        n_rows = rng.choice([0, 12, 25])
        rows = [
            (
                _make_order_line(rng, 0)
                if kind is ORDER_FILE
                else _make_refund_attempt(rng)
            )
            for _ in range(n_rows)
        ]
        line_end = rng.choice(["\n", "\r\n"])
        body = render_csv(
            kind,
            rows,
            headers[: rng.choice([None, None, None, -1])],
            lineterminator=line_end,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        variants = [
            body,
            "\ufeff" + body,
            body.removesuffix(line_end),
            f"{line_end}{body}\nshort",
        ]
        return rng.choice([*variants * 4, ""])

    files = [
        (99, "Order History.csv.bak", "Order ID"),
        (99, "a/order history.csv", "Order ID"),
    ]
    for account_id in range(24):
        for kind in (ORDER_FILE, REFUND_FILE):
            folders = rng.sample(
                ["", "a/", "B/deep/", "é/"], rng.choice([0, 1, 1, 1, 2, 3])
            )
            files += [
                (account_id, folder + kind.name, generate_csv(kind))
                for folder in folders
            ]
    first_upload = datetime(2026, 1, 1, tzinfo=timezone.utc)
    return [
        {
            "file_id": file_id,
            "account_id": account_id,
            "file_path": path,
            "received_at": first_upload + timedelta(hours=rng.randrange(999)),
            "file_text": content,
        }
        for file_id, (account_id, path, content) in enumerate(files)
    ]


def _pick_account_for_order(rng: Random, order_key: int) -> int:
    """Return the order's account id or, occasionally, a random one (the warehouse allows this)."""
    owner_id = 1 if order_key % 3 == 0 else 20 + order_key % 22
    return owner_id if rng.random() < 0.9 else rng.randrange(20, 46)


def _make_order(rng: Random, order_key: int) -> dict:
    return {
        "order_key": order_key,
        "account_id": _pick_account_for_order(rng, order_key),
        "order_date": rng.choice(DATES),
    }


def _make_item(rng: Random, index: int) -> dict:
    order_key = rng.randrange(130)
    return {
        "item_id": index * 3 - 20,
        "account_id": _pick_account_for_order(rng, order_key),
        "order_key": order_key,
        "ts": datetime(2023, 1, 1, tzinfo=timezone.utc),
        "local_date": rng.choice(DATES),
        "local_hour": rng.choice([3, 4, 21, 22, 24, *range(5, 20)]),
        "total": Decimal(rng.choice(TOTALS)),
        "quantity": rng.choice([0, 1, 5]),
        "category": rng.choice(CATEGORIES),
        "payment": rng.choice(WAREHOUSE_PAYMENT_METHODS),
        "shipping_charge": Decimal(rng.choice(["0", "0", "-1", "4.99"])),
    }


def _make_refund(rng: Random, index: int) -> dict:
    order_key = rng.randrange(150)
    return {
        "refund_id": 1_000 - index,
        "account_id": _pick_account_for_order(rng, order_key) if index else 77,
        "order_key": order_key,
        "amount": Decimal(rng.choice(TOTALS[:-2])),
        "reason": rng.choice(REFUND_REASONS + REASONS_WITH_PII),
        "refund_date": rng.choice(DATES),
    }


def _make_request(rng: Random, request_id: int) -> dict:
    date_bounds = [
        *[None] * 6,
        *DATES,
        date(2019, 1, 31),
        date(2023, 7, 15),
        date(2026, 1, 1),
    ]
    return {
        "request_id": request_id,
        "account_id": rng.choice([1, rng.randrange(18, 48), rng.randrange(18, 80)]),
        "date_from": rng.choice(date_bounds),
        "date_to": rng.choice(date_bounds),
    }


def _make_accounts(rng: Random) -> list[dict]:
    time_zones = [
        None,
        "",
        "UTC",
        "EST",
        "Asia/Kolkata",
        "asia/kolkata",
        "Etc/GMT-14",
        "Mars/Base",
    ]
    return [
        {
            "account_id": account_id,
            "time_zone": time_zones[(account_id + 3) % len(time_zones)],
            "segment": rng.choice([None, "household", "Household", "Unknown"]),
        }
        for account_id in range(1, 36)
    ]


def _make_product_label(rng: Random) -> dict:
    return {
        "product_name": rng.choice(PRODUCT_NAMES),
        "category": rng.choice([None, *CATEGORIES[:5]]),
        "labeled_on": rng.choice([date(2025, 12, 31), date(2026, 1, 1)]),
    }
