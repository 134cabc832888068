"""Normalize payment descriptions to card networks, keeping card digits out of the warehouse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cartledger.functions.parsing import null_to_empty

# Gift card labels in the export and the warehouse, and the fallback for a missing payment.
EXPORTED_GIFT_CARD = "Gift Certificate/Card"
GIFT_CARD = "Gift Card"
OTHER_PAYMENT = "Other"

_CARD_DIGITS = r"(?U)(?:\s*+-\s*+)?+\d++"
_TRIMMED = r"(?Us)\S(?:.*\S)?"
# Matches " and " with surrounding whitespace, except a space that starts the next " and ".
_SEPARATOR = r"(?U)\s*? and (?:(?! and )\s)*+"


def strip_card_digits(description: Column) -> Column:
    """Remove suffixes such as `` - 1234`` and all other Unicode digits, then trim whitespace."""
    return F.regexp_extract(
        F.regexp_replace(description, _CARD_DIGITS, ""), _TRIMMED, 0
    )


def payment_networks(description: Column) -> Column:
    """``Zephra - 12 and Gift Certificate/Card`` becomes ``Gift Card + Zephra``.

    Networks are sorted, so that a combination has one spelling whichever card came first.
    """
    without_digits = strip_card_digits(null_to_empty(description))
    text = F.replace(without_digits, F.lit(EXPORTED_GIFT_CARD), F.lit(GIFT_CARD))
    networks = F.sort_array(F.array_remove(F.split(text, _SEPARATOR), ""))
    # ``split`` recompiles its regex for every row, so skip it for single payments.
    return (
        F.when(text == "", OTHER_PAYMENT)
        .when(text.contains(" and "), F.array_join(networks, " + "))
        .otherwise(text)
    )
