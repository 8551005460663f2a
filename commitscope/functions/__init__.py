"""Column expressions: strict JSON codecs, intervals, times and metric lines."""

from commitscope.functions.intervals import DEFAULT_AS_OF, interval_cutoff
from commitscope.functions.json_codec import (
    encode_commit,
    parse_local_date_time,
    with_decoded_account,
    with_decoded_commit,
    with_strict_object,
)
from commitscope.functions.times import DEFAULT_ZONE, localize

__all__ = [
    "DEFAULT_AS_OF",
    "DEFAULT_ZONE",
    "encode_commit",
    "interval_cutoff",
    "localize",
    "parse_local_date_time",
    "with_decoded_account",
    "with_decoded_commit",
    "with_strict_object",
]
