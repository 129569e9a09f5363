"""Readable labels for the vendor, rate and payment codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meter vendor codes and their names.
VENDOR_LABELS = {
    1: "Creative Mobile Technologies",
    2: "Curb Mobility",
    6: "Myle Technologies",
    7: "Helix",
}

# Rate codes and their names; 99 is what a missing rate code defaults to.
RATECODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated fare",
    6: "Group ride",
    99: "Null/Unknown",
}

# Payment type codes and their names.
PAYMENT_LABELS = {
    0: "Flex Fare",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Label of any code missing from a table above, and of a NULL code.
UNKNOWN_LABEL = "Other/Unknown"


def decode(code: str | Column, labels: dict[int, str], default: str = UNKNOWN_LABEL) -> Column:
    """Look a code up in a literal map; unlisted and NULL codes get ``default``.

    The map is a literal, so Catalyst folds it once and the lookup stays
    inside generated code.
    """
    c = F.col(code) if isinstance(code, str) else code
    pairs: list[Column] = []
    for key, value in labels.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(default))


def with_labels(df):
    """Add ``vendor_desc``, ``ratecode_desc`` and ``payment_desc``."""
    return df.select(
        "*",
        decode("vendorid", VENDOR_LABELS).alias("vendor_desc"),
        decode("ratecodeid", RATECODE_LABELS).alias("ratecode_desc"),
        decode("payment_type", PAYMENT_LABELS).alias("payment_desc"),
    )
