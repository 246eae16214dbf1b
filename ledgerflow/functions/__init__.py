"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from ledgerflow.functions.amounts import exact_sum, fits_decimal38, negate, to_decimal38
from ledgerflow.functions.hexwords import hex_word_to_decimal38, is_address, is_hash, topic_address
from ledgerflow.functions.timefmt import (
    utc_date,
    utc_hour_label,
    utc_hour_label_12h,
    utc_hour_start,
    hour_label_from_start,
)

__all__ = [
    "exact_sum", "fits_decimal38", "negate", "to_decimal38",
    "hex_word_to_decimal38", "is_address", "is_hash", "topic_address",
    "utc_date", "utc_hour_label", "utc_hour_label_12h", "utc_hour_start", "hour_label_from_start",
]
