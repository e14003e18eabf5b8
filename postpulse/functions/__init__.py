"""Column expressions shared by the operators. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from postpulse.functions.calendar import (
    MONTH_NAMES, day_bucket, epoch_hour_of_day, hour_index, hour_start, month_name, utc_month,
)
from postpulse.functions.fields import field_at, has_digits, valid_id
from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.functions.tags import decode_tag_text, encode_tag_text, lower_tags, nonempty
from postpulse.functions.text import (
    ASCII_PUNCTUATION, CONTROL_CHARACTERS, strip_punctuation, word_tokens,
)

__all__ = [
    "MONTH_NAMES", "day_bucket", "epoch_hour_of_day", "hour_index", "hour_start", "month_name",
    "utc_month", "field_at", "has_digits", "valid_id",
    "broadcast_if_bounded", "decode_tag_text", "encode_tag_text", "lower_tags", "nonempty",
    "ASCII_PUNCTUATION", "CONTROL_CHARACTERS", "strip_punctuation", "word_tokens",
]
