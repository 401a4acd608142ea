"""Column expressions shared by every job: keys, payloads, canonical text, hashes and dates."""

from tidemark.functions.fingerprint import (
    canonical_column,
    canonical_json,
    canonical_record,
    canonical_text,
    is_json_object,
    json_record,
    natural_key,
    parse_day,
    payload_json,
    row_hash,
)

__all__ = [
    "canonical_column",
    "canonical_json",
    "canonical_record",
    "canonical_text",
    "is_json_object",
    "json_record",
    "natural_key",
    "parse_day",
    "payload_json",
    "row_hash",
]
