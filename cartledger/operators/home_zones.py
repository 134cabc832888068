"""Measure how the warehouse's single time zone distorts metrics for accounts in other zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartledger.functions.dates import DEFAULT_ZONE, local_date, local_hour
from cartledger.functions.labels import is_late_night
from cartledger.functions.money import rounded_ratio
from cartledger.operators.order_lines import filter_valid_lines
from cartledger.operators.skew import HotKeys


def late_night_by_home_zone(
    lines: DataFrame, accounts: DataFrame, default_zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count each account's late-night lines in its home and default zones, and date mismatches.

    Accounts without a valid time zone name fall back to the default zone.
    """
    valid_zones_sql = ", ".join(
        f"'{name}'" for name in region_zones(lines.sparkSession)
    )
    home_zones = accounts.filter(f"time_zone IN ({valid_zones_sql})").select(
        "account_id", "time_zone"
    )
    valid_lines = filter_valid_lines(lines, default_zone).select(
        "account_id", "ts", "local_date", "local_hour"
    )
    lines_with_zone = HotKeys.find(lines, ["account_id"]).join(
        valid_lines, home_zones, "left"
    )

    timestamp, zone = F.col("ts"), F.col("time_zone")
    late_home_count = F.count_if(is_late_night(local_hour(timestamp, zone)))
    return (
        lines_with_zone.fillna({"time_zone": default_zone})
        .groupBy("account_id", zone)
        .agg(
            F.count("*").alias("items"),
            late_home_count.alias("late_home"),
            F.count_if(is_late_night(F.col("local_hour"))).alias("late_default"),
            F.count_if(local_date(timestamp, zone) != F.col("local_date")).alias(
                "date_shifted"
            ),
            rounded_ratio(late_home_count * 100, F.count("*"), 1).alias(
                "late_night_pct"
            ),
        )
    )


def region_zones(spark: SparkSession) -> list[str]:
    """Return UTC and the JVM's IANA ``Area/Location`` zone ids. The JVM fails on unknown ids."""
    java = spark._jvm.java
    names = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    regions = (
        name for name in names if "/" in name and not name.startswith("SystemV/")
    )
    return sorted(["UTC", *regions])
