"""Publish one self-contained HTML dashboard per account, with client-side date filtering.

Pages embed daily aggregates rather than items. These give exact results for every panel over any
date range. Their row count is bounded by the date span, so even the largest account's page opens
in a browser.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from importlib import resources
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pandas as pd
from pyarrow import NativeFile
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.functions import labels
from cartledger.functions.categories import OTHER_CATEGORY
from cartledger.functions.dates import WEEKDAYS
from cartledger.functions.payments import strip_card_digits
from cartledger.functions.privacy import redacted
from cartledger.operators.frames import union_by_name
from cartledger.operators.ranges.activity import Activity
from cartledger.operators.ranges.breakdowns import TOP_PAYMENTS, TOP_REASONS
from cartledger.operators.ranges.series import TRENDING_CATEGORIES
from cartledger.sources.filesystem import TempFolder
from cartledger.sources.scratch import scratch_scope
from cartledger.sources.tables import write_table
from cartledger.sources.task_files import TaskFolder
from cartledger.sources.versions import current_version, new_version

_LISTING = "account_id bigint, page string, tallies bigint, bytes bigint"
_TALLY = {
    "facet": "string",
    "day": "date",
    "label": "string",
    "count": "long",
    "cents": "long",
}
# Pages are sharded across this many folders because file systems limit entries per directory.
_FOLDERS = 1_000


def publish_pages(
    items: DataFrame,
    refunds: DataFrame,
    categories: Sequence[str],
    target: str,
    note: str = "",
) -> DataFrame:
    """Replace the pages at ``target`` and return each page's version-relative path and size.

    A stored category that is not in ``categories`` may be a product name, so it is shown as Other.
    """
    spark = items.sparkSession
    category = F.col("category")
    safe_category = F.when(category.isin(list(categories)), category).otherwise(
        OTHER_CATEGORY
    )
    fields = [F.col(name).cast("string") for name in _TALLY]
    # Escape "<" so that a refund reason cannot close the enclosing script element.
    escaped_json = F.replace(F.to_json(F.array(*fields)), F.lit("<"), F.lit("\\u003c"))
    with scratch_scope(), new_version(spark, target) as folder:
        lines = (
            daily_aggregates(items.withColumn("category", safe_category), refunds)
            .select("account_id", escaped_json.alias("text"))
            .repartition("account_id")
            .sortWithinPartitions("account_id", "text")
        )
        staging_folder = TempFolder(spark, folder, "drafts")
        try:
            task_folders = TaskFolder.of(spark, folder), TaskFolder.of(
                spark, staging_folder.path
            )
            write_partition = _page_writer(*task_folders, *_page_template(note))
            return write_table(
                lines.mapInPandas(write_partition, _LISTING), folder, "pages"
            )
        finally:
            staging_folder.remove()


def read_pages(spark: SparkSession, target: str) -> DataFrame:
    """Read the ``daily_aggregates`` in the current pages, plus their notes as facet ``note``."""
    folder = current_version(spark, target)
    line = F.col("value")
    lines = spark.read.text(folder, pathGlobFilter="*.html", recursiveFileLookup=True)
    account_id = (
        F.substring_index("_metadata.file_name", ".", 1)
        .cast("long")
        .alias("account_id")
    )
    note = F.get_json_object(F.regexp_extract(line, ">(.*)</script>", 1), "$.note")
    is_aggregate = line.startswith('["')
    is_settings = line.contains(' id="settings">')
    aggregate = F.from_json(F.regexp_replace(line, ",$", ""), "array<string>")
    fields = F.when(is_aggregate, aggregate).otherwise(
        F.array(F.lit("note"), F.lit(None), note)
    )
    typed_columns = (
        F.get("fields", i).cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(_TALLY.items())
    )
    records = lines.where(is_aggregate | is_settings).select(
        account_id, fields.alias("fields")
    )
    return records.select("account_id", *typed_columns)


def daily_aggregates(items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Aggregate a ``count`` and a sum in ``cents`` by account, ``facet``, ``day`` and ``label``.

    Redacts any card digits, order IDs and email addresses that leaked into the warehouse.
    """
    total = F.col("total")
    shipping = F.col("shipping_charge")

    def build_facet(
        facet: str, date_column: str, label: Column, count: Column, amount: Column
    ) -> Column:
        return F.struct(
            F.lit(facet).alias("facet"),
            F.col(date_column).alias("day"),
            label.cast("string").alias("label"),
            count.cast("long").alias("count"),
            (amount * 100).cast("long").alias("cents"),
        )

    def explode_facets(df: DataFrame, *facets: Column) -> DataFrame:
        return df.select("account_id", F.inline(F.array(*facets)))

    one = F.lit(1)
    zero = F.lit(0)
    empty_label = F.lit("")
    activity = Activity.of_accounts(items, refunds).with_stored_orders()
    facet_rows = union_by_name(
        # An account with only orphaned refunds (no matching order) still gets a page.
        refunds.select("account_id", F.lit("account").alias("facet")),
        explode_facets(
            items,
            build_facet("category", "local_date", F.col("category"), one, total),
            build_facet(
                "payment", "local_date", strip_card_digits(F.col("payment")), one, zero
            ),
            build_facet("hour", "local_date", F.col("local_hour"), one, zero),
            build_facet("band", "local_date", labels.band_number(total), one, zero),
            build_facet("free_shipping", "local_date", shipping <= 0, one, shipping),
        ),
        explode_facets(
            activity.orders(),
            build_facet("order", "day", F.col("previous_day"), F.col("orders"), zero),
        ),
        explode_facets(
            activity.refunded(),
            build_facet(
                "refund",
                "day",
                empty_label,
                F.col("refunded_orders"),
                F.col("refunded"),
            ),
        ),
        explode_facets(
            activity.reasons,
            build_facet(
                "reason", "day", redacted(F.col("reason")), F.col("refunds"), zero
            ),
        ),
    )
    return facet_rows.groupBy("account_id", "facet", "day", "label").agg(
        F.sum("count").alias("count"), F.sum("cents").alias("cents")
    )


def _page_template(note: str) -> tuple[str, str]:
    """Render the HTML before and after the embedded aggregates, which all pages share."""
    settings = {
        "generated": date.today().isoformat(),
        "note": note,
        "weekdays": WEEKDAYS,
        "bands": labels.band_labels("\N{EN DASH}"),
        "night": [labels.NIGHT_STARTS, labels.NIGHT_ENDS],
        "nocturnalFrom": labels.NOCTURNAL_FROM,
        "daylightUpTo": labels.DAYLIGHT_UP_TO,
        "boomerangFrom": labels.BOOMERANG_FROM,
        "selectiveFrom": labels.SELECTIVE_FROM,
        "frequentFrom": labels.FREQUENT_SHOPPER_THRESHOLD,
        "top": {
            "categories": TRENDING_CATEGORIES,
            "payments": TOP_PAYMENTS,
            "reasons": TOP_REASONS,
        },
    }
    assets = resources.files(__package__) / "page"
    before, _, after = (
        (assets / "page.html").read_text("utf-8").partition("{{tallies}}")
    )
    script = "\n".join(
        (assets / name).read_text("utf-8") for name in ("figures.js", "view.js")
    )
    settings_json = json.dumps(settings).replace("<", "\\u003c")
    return before.replace("{{settings}}", settings_json), after.replace(
        "{{script}}", script
    )


def _page_writer(
    folder: TaskFolder, staging_folder: TaskFolder, before: str, after: str
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Return a ``mapInPandas`` function that streams account-sorted lines to one file per account.

    Spark's writers cannot set file names. A page is moved out of ``staging_folder`` only once it
    is complete, and every attempt writes the same bytes, so failed and retried tasks are safe.
    """

    def write_page(stream: NativeFile, chunks: Iterable[pd.Series]) -> tuple[int, int]:
        row_count = 0
        byte_count = stream.write(before.encode())
        for chunk in chunks:
            byte_count += stream.write(
                ((",\n" if row_count else "") + ",\n".join(chunk)).encode()
            )
            row_count += len(chunk)
        return row_count, byte_count + stream.write(after.encode())

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (filesystem, output_root), (_, staging_root) = (
            folder.open(),
            staging_folder.open(),
        )
        chunks = (
            chunk for batch in batches for chunk in batch.groupby("account_id")["text"]
        )
        manifest = []
        for account_id, account_chunks in groupby(chunks, key=itemgetter(0)):
            shard = f"pages/{account_id % _FOLDERS:03d}"
            page_path = f"{shard}/{account_id}.html"
            staging_path = f"{staging_root}/{uuid4().hex}"
            with filesystem.open_output_stream(staging_path) as stream:
                manifest.append(
                    (
                        account_id,
                        page_path,
                        *write_page(stream, map(itemgetter(1), account_chunks)),
                    )
                )
            filesystem.create_dir(f"{output_root}/{shard}")
            filesystem.move(staging_path, f"{output_root}/{page_path}")
        yield pd.DataFrame(manifest, columns=["account_id", "page", "tallies", "bytes"])

    return write_partition
