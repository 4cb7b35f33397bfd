"""Column expressions: time conversion, JSON field reading and record encoding.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from ridewatch.functions.times import epoch_text_to_timestamp, whole_millis, minus_millis
from ridewatch.functions.json_fields import (
    parse_json_object,
    field_text,
    field_int,
    is_present,
    is_json_null,
    MESSAGE_FIELDS,
)

__all__ = [
    "epoch_text_to_timestamp",
    "whole_millis",
    "minus_millis",
    "parse_json_object",
    "field_text",
    "field_int",
    "is_present",
    "is_json_null",
    "MESSAGE_FIELDS",
]
