"""Column -> Column helpers. All are built-in Spark expressions (no Python UDFs),
so they stay inside whole-stage code generation and work in batch and streaming."""

from pulseboard.functions.dates import (
    parse_order_date,
    parse_tweet_timestamp,
    utc_day,
    utc_hour_start,
    month_start,
)
from pulseboard.functions.text import first_name_token, gender_from_class, sentiment_label
from pulseboard.functions.json_codec import (
    payload_text,
    payload_problem,
    decode_sales_payload,
    decode_tweet_payload,
    encode_json,
)

__all__ = [
    "parse_order_date",
    "parse_tweet_timestamp",
    "utc_day",
    "utc_hour_start",
    "month_start",
    "first_name_token",
    "gender_from_class",
    "sentiment_label",
    "payload_text",
    "payload_problem",
    "decode_sales_payload",
    "decode_tweet_payload",
    "encode_json",
]
