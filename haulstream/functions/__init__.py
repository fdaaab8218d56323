"""Column-level building blocks: JSON codec, event-time parsing, labels, text cleanup."""

from haulstream.functions.event_time import EVENT_TIME_PATTERN, parse_event_time
from haulstream.functions.json_codec import decode_json, encode_json, is_json_object, json_text
from haulstream.functions.labels import (bucket_label, label_table, offset_columns, stand_in_bucket,
                                         synthetic_keys, validate_label_params)
from haulstream.functions.text import clean_name

__all__ = [
    "EVENT_TIME_PATTERN", "parse_event_time", "decode_json", "encode_json", "is_json_object", "json_text",
    "bucket_label", "label_table", "offset_columns", "stand_in_bucket", "synthetic_keys",
    "validate_label_params", "clean_name",
]
