"""Text lines of the four metrics and the names of their logs.

The names and label texts are the wire format the metric logs and the
metrics file carry; the mix of hyphens and underscores is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Metric log names (one log per metric).
TOTAL_COMMITS_LOG = "github-metrics-total-commits"
TOTAL_COMMITTERS_LOG = "github-metrics-total-committers"
TOP_COMMITTERS_LOG = "github-metrics-top-committers"
LANGUAGES_LOG = "github-metrics-languages"
METRIC_LOGS = (TOTAL_COMMITS_LOG, TOTAL_COMMITTERS_LOG, LANGUAGES_LOG, TOP_COMMITTERS_LOG)

# Record keys and value labels of each metric line.
TOTAL_COMMITS_KEY = "total-commits-number"
TOTAL_COMMITS_LABEL = "total_commits"
TOTAL_COMMITTERS_KEY = "total_committers"
TOTAL_COMMITTERS_LABEL = "total_committers"
TOP_COMMITTERS_KEY = "top5-committers"
TOP_COMMITTERS_LABEL = "top5_committers"


def count_line(label: Column | str, n: Column) -> Column:
    """``<label>: N`` with N in plain decimal."""
    label = F.lit(label) if isinstance(label, str) else label
    return F.concat(label, F.lit(": "), n.cast("bigint").cast("string"))


def leaderboard_entry(author: Column, n: Column) -> Column:
    """``author (N)``."""
    return F.concat(author, F.lit(" ("), n.cast("bigint").cast("string"), F.lit(")"))


def leaderboard_text(entries: Column) -> Column:
    """``top5_committers: a (3), b (1)`` from an array of entries in rank order."""
    return F.concat(F.lit(TOP_COMMITTERS_LABEL + ": "), F.array_join(entries, ", "))
