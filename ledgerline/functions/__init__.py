"""Column expressions: parsing, business measures and hashing."""

from .hashing import error_fingerprint, last_line, salted_sha256, surrogate_key
from .metrics import (count_status, failed_count, pct_half_up, pct_raw, revenue,
                      round_money, total_amount)
from .parsing import empty_to_null, is_blank_id, parse_amount, parse_date

__all__ = [
    "count_status", "empty_to_null", "error_fingerprint", "failed_count",
    "is_blank_id", "last_line", "parse_amount", "parse_date", "pct_half_up",
    "pct_raw", "revenue", "round_money", "salted_sha256", "surrogate_key",
    "total_amount",
]
