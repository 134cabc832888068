"""Patterns and redaction for sensitive data that must not appear in dashboards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGIT = r"\p{Nd}"
ORDER_ID = r"[0-9]{3}-[0-9]{7}-[0-9]{7}"
EMAIL_MARKER = r"[A-Za-z0-9]@[A-Za-z0-9]"


def redacted(note: Column) -> Column:
    """Replace order IDs and email addresses in free text with placeholders."""
    without_emails = F.regexp_replace(note, rf"(?<!\S)\S*?{EMAIL_MARKER}\S*", "[mail]")
    return F.regexp_replace(without_emails, ORDER_ID, "[order]")
