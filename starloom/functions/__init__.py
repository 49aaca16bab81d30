"""Column expressions: event times, calendar parts, casts, ids and label text."""

from starloom.functions.casts import (
    exact_duration, parse_mmddyyyy, sas_date, text_to_double, text_to_int, text_to_long,
    user_id, whole_int, whole_long,
)
from starloom.functions.keys import dense_ids, play_hash_id, unique_ids
from starloom.functions.text import clean_label_part, strip_blanks, unquote_label
from starloom.functions.time import (
    DAY_NAMES, calendar_parts, epoch_millis, epoch_seconds, weekday_label, weekday_monday0,
    weekday_sunday0, weekday_sunday1,
)

__all__ = [
    "DAY_NAMES", "calendar_parts", "clean_label_part", "dense_ids", "epoch_millis",
    "epoch_seconds", "exact_duration", "parse_mmddyyyy", "play_hash_id", "sas_date",
    "strip_blanks", "text_to_double", "text_to_int", "text_to_long", "unique_ids",
    "unquote_label", "user_id", "weekday_label", "weekday_monday0", "weekday_sunday0",
    "weekday_sunday1", "whole_int", "whole_long",
]
