"""Column expressions: JSON payload decoding, time conversion, record encoding."""

from orderlake.functions.json import (
    decode_text,
    decode_columns,
    has_member,
    is_json_object,
    member_is_null,
    member_text,
    null_status_marker,
    parse_payload,
    to_record_json,
)
from orderlake.functions.time import epoch_millis_to_timestamp

__all__ = [
    "decode_columns",
    "decode_text",
    "epoch_millis_to_timestamp",
    "has_member",
    "is_json_object",
    "member_is_null",
    "member_text",
    "null_status_marker",
    "parse_payload",
    "to_record_json",
]
