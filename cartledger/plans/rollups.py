"""Publish warehouse-wide aggregates so downstream jobs can avoid scanning the items table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from cartledger.operators import summaries
from cartledger.sources.versions import publish_tables


class Rollups(NamedTuple):
    """Additive daily aggregates, plus spend per order and day for non-additive metrics."""

    daily: DataFrame
    order_daily: DataFrame


def publish_rollups(items: DataFrame, target: str) -> Rollups:
    """Replace both rollups at ``target`` and return the published tables."""
    rollups = Rollups(summaries.daily_rollup(items), summaries.order_daily_spend(items))
    return Rollups(**publish_tables(items.sparkSession, target, rollups._asdict()))


def publish_sketches(items: DataFrame, target: str) -> DataFrame:
    """Replace the daily sketches at ``target`` and return the published table."""
    tables = {"daily_sketches": summaries.daily_sketches(items)}
    return publish_tables(items.sparkSession, target, tables)["daily_sketches"]
