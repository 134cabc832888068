"""Report labels and thresholds: price bands, late-night hours and shopper personas."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edges of the six price bands in dollars (lower bound inclusive, upper bound exclusive).
BAND_EDGES = (0, 10, 25, 50, 100, 250, 10**12)
BAND_NUMBERS = range(1, len(BAND_EDGES))

# Late night runs from 22:00 (inclusive) to 04:00 (exclusive).
NIGHT_STARTS, NIGHT_ENDS = 22, 4

# Persona thresholds: percentage of items bought late, spend refunded and days with a purchase.
NOCTURNAL_FROM, DAYLIGHT_UP_TO = 20, 8
BOOMERANG_FROM, SELECTIVE_FROM = 40, 15
FREQUENT_SHOPPER_THRESHOLD = 30


def open_band_number(price: Column) -> Column:
    """Return the price band (1 to 6), treating the first and last bands as open-ended."""
    return sum(((price >= edge).cast("int") for edge in BAND_EDGES[1:-1]), F.lit(1))


def band_number(price: Column) -> Column:
    """Return the price band (1 to 6), or 0 for an out-of-range price such as a credit."""
    in_range = (price >= BAND_EDGES[0]) & (price < BAND_EDGES[-1])
    return F.when(in_range, open_band_number(price)).otherwise(0)


def band_labels(dash: str) -> list[str]:
    """Return all price band labels: ``<$10``, ``$10-25``, ..., ``$250+``."""
    inner_edges = BAND_EDGES[1:-1]
    inner_labels = [f"${low}{dash}{high}" for low, high in pairwise(inner_edges)]
    return [f"<${inner_edges[0]}", *inner_labels, f"${inner_edges[-1]}+"]


def band_label(band: Column, dash: str) -> Column:
    """Return the label for a price band (1 to 6)."""
    return F.element_at(F.lit(band_labels(dash)), band)


def is_late_night(hour: Column) -> Column:
    """Return whether an hour of day falls in the late-night window."""
    return (hour >= NIGHT_STARTS) | (hour < NIGHT_ENDS)


def persona(
    item_count: Column, late_item_count: Column, spend: Column, refunded: Column
) -> Column:
    """A title such as ``The Twilight Selective Keeper``.

    Shares are compared by multiplying out, so a share right on a threshold is never misjudged.
    """

    def refund_rate_at_least(percent: int) -> Column:
        excess = refunded * 100 - spend * percent
        return ((spend > 0) & (excess >= 0)) | ((spend < 0) & (excess <= 0))

    time_label = (
        F.when(late_item_count * 100 >= item_count * NOCTURNAL_FROM, "Nocturnal")
        .when(late_item_count * 100 <= item_count * DAYLIGHT_UP_TO, "Daylight")
        .otherwise("Twilight")
    )
    refund_label = (
        F.when(refund_rate_at_least(BOOMERANG_FROM), "Boomerang Buyer")
        .when(refund_rate_at_least(SELECTIVE_FROM), "Selective Keeper")
        .otherwise("No-Regrets Shopper")
    )
    return F.concat_ws(" ", F.lit("The"), time_label, refund_label)


def is_frequent(purchase_days: Column, span_days: Column) -> Column:
    """Return whether the share of days with a purchase meets the frequent-shopper threshold."""
    return purchase_days * 100 >= span_days * FREQUENT_SHOPPER_THRESHOLD
