"""Column-level helpers built only from Spark's built-in expressions."""

from landfall.functions.days import parse_day, stamp_day, utc_day, utc_day_text
from landfall.functions.decode import (decode_readings, expand_struct, flatten_location,
                                       parse_json, payload_text)
from landfall.functions.encode import encode_json, json_write_options
from landfall.functions.text import collapse_lower, trim_lower, trim_ws

__all__ = [
    "collapse_lower", "decode_readings", "encode_json", "expand_struct", "flatten_location",
    "json_write_options", "parse_day", "parse_json", "payload_text", "stamp_day", "trim_lower",
    "trim_ws", "utc_day", "utc_day_text",
]
