"""Account requests: decode, quarantine, cutoffs and rejects.

A request line is ``{"account":"<login>","interval":"<n><unit>"}``.  Lines
that do not decode strictly are set aside with their text; decoded requests
with an interval that cannot give a cutoff are rejected with a reason.  All
of it is per-row column work with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitscope.functions.intervals import DEFAULT_AS_OF, interval_cutoff
from commitscope.functions.json_codec import with_decoded_account

UNDECODABLE = "undecodable"


def _with_request(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_decoded_account(lines).withColumn(
        "iv", F.when(F.col("req.ok"), interval_cutoff(F.col("req.interval"), as_of))
    )


def decode_accounts(lines: DataFrame) -> DataFrame:
    """(seq, account, interval) for every line that decodes; others are absent."""
    return (
        with_decoded_account(lines)
        .where(F.col("req.ok"))
        .select("seq", F.col("req.account").alias("account"), F.col("req.interval").alias("interval"))
    )


def drop_malformed_accounts(lines: DataFrame) -> DataFrame:
    """(seq, value) of every line that does not decode: the quarantine."""
    return (
        with_decoded_account(lines)
        .where(~F.col("req.ok"))
        .select("seq", "value")
    )


def account_cutoffs(lines: DataFrame, as_of=DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """(seq, account, interval, cutoff) of every decoded request with a valid interval.

    ``as_of`` is one time for all lines, or a column with each line's own; ``keep``
    names further columns of the lines to pass on.
    """
    return (
        _with_request(lines, as_of)
        .where(F.col("req.ok") & F.col("iv.reason").isNull())
        .select(
            "seq",
            F.col("req.account").alias("account"),
            F.col("req.interval").alias("interval"),
            F.col("iv.cutoff").alias("cutoff"),
            *keep,
        )
    )


def invalid_intervals(lines: DataFrame, as_of=DEFAULT_AS_OF, fail_fast: bool = False) -> DataFrame:
    """(seq, account, interval, reason) of decoded requests without a valid interval.

    With ``fail_fast`` the job stops with an error at the first such request
    instead of returning it.
    """
    bad = (
        _with_request(lines, as_of)
        .where(F.col("req.ok") & F.col("iv.reason").isNotNull())
        .select(
            "seq",
            F.col("req.account").alias("account"),
            F.col("req.interval").alias("interval"),
            F.col("iv.reason").alias("reason"),
        )
    )
    if fail_fast:
        # In a filter the error can't be pruned with a column that nobody reads.
        message = F.concat(F.lit("invalid interval ("), F.col("reason"), F.lit(") in request "), F.col("seq").cast("string"))
        bad = bad.where(F.raise_error(message).cast("boolean"))
    return bad


def request_status(lines: DataFrame, as_of=DEFAULT_AS_OF, keep: Sequence[str] = ()) -> DataFrame:
    """Every line with its decoded request and status.

    Returns (seq, value, account, interval, cutoff, status); status is ``ok``,
    ``undecodable``, ``malformed``, ``out_of_range`` or ``unsupported_unit``.
    ``keep`` names further columns of the lines to pass on.
    """
    status = F.when(~F.col("req.ok"), F.lit(UNDECODABLE)).otherwise(
        F.coalesce(F.col("iv.reason"), F.lit("ok"))
    )
    return _with_request(lines, as_of).select(
        "seq",
        "value",
        F.when(F.col("req.ok"), F.col("req.account")).alias("account"),
        F.when(F.col("req.ok"), F.col("req.interval")).alias("interval"),
        F.col("iv.cutoff").alias("cutoff"),
        status.alias("status"),
        *keep,
    )


def account_rejects(lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """(seq, value, reason) of every line that yields no valid request."""
    return (
        request_status(lines, as_of)
        .where(F.col("status") != "ok")
        .select("seq", "value", F.col("status").alias("reason"))
    )
