"""Strict JSON decoding and canonical JSON encoding, as Spark column expressions.

Records on the logs are JSON text with no schema.  The producer side uses a
strict JSON reader: double-quoted names and strings only, no comments, no
NaN, no leading zeros, no raw control characters, no unknown field names, and
only scalars (string, number, boolean, null) as field values.  Text after the
closing brace is ignored and of a repeated field the last one wins.

Spark's ``from_json`` is more lenient by default (single quotes, NaN), keeps
unknown fields silently and turns an object found in a string field into its
JSON text.  ``with_strict_object`` closes each gap with a guard that stays inside
the JVM: parser options, a corrupt-record column, a field-name check with
``json_object_keys`` and, only for values that look like an object or array,
a typed re-parse into ``VARIANT``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType, VariantType

# Field names of a commit record; ``dateTime`` is accepted on input as another
# name for ``localDateTime``.
COMMIT_FIELDS = ("author", "localDateTime", "dateTime", "sha", "language", "message", "repository")
# Field names of an account request.
ACCOUNT_FIELDS = ("account", "interval")

CORRUPT = "_corrupt_record"

# Reader options that make Spark's JSON parser as strict as a default JSON
# mapper.  They are always passed, also because ``from_json`` without options
# lets schema pruning skip the checks on fields a query does not select.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

# Local date-time text: yyyy-MM-ddTHH:mm[:ss[.fraction]] with an optional
# trailing Z.  ``\A`` and ``\z`` anchor the whole text (``$`` would also match
# before a trailing newline); only ASCII digits are accepted.
LOCAL_DATE_TIME_PATTERN = (
    r"\A([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})"
    r"(?::([0-9]{2})(?:\.([0-9]{1,9}))?)?Z?\z"
)


def _schema(fields, data_type) -> StructType:
    return StructType(
        [StructField(f, data_type) for f in fields] + [StructField(CORRUPT, StringType())]
    )


def with_strict_object(df: DataFrame, value: str, fields, out: str) -> DataFrame:
    """Add ``out``: ``value`` decoded as one flat JSON object with ``fields``.

    ``out`` is a struct with one string field per name plus ``ok``: true when
    the value is a strict JSON object whose names are all among ``fields`` and
    whose values are scalars.  Numbers and booleans come back as their text.
    When ``ok`` is false the fields must not be used.

    The parse runs in its own projection so every later use reads the
    parsed struct instead of parsing again.
    """
    fields = tuple(fields)
    p, k, v = f"_{out}_p", f"_{out}_k", f"_{out}_v"
    df = df.withColumns(
        {
            p: F.from_json(F.col(value), _schema(fields, StringType()), STRICT_JSON_OPTIONS),
            k: F.json_object_keys(F.col(value)),
        }
    )
    parsed = F.col(p)
    # An object or array in a field comes back as JSON text starting with a
    # brace or bracket.  A plain string may start the same way, and of a repeated
    # field only the last value comes back, so those rows are parsed again as a
    # map of VARIANT, which has the JSON type of every value.
    looks_nested = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.substring(parsed[f], 1, 1).isin("{", "["), F.lit(False)) for f in fields],
    ) | (F.size(F.array_distinct(k)) < F.size(k))
    df = df.withColumn(
        v,
        F.when(
            looks_nested,
            F.from_json(F.col(value), MapType(StringType(), VariantType()), STRICT_JSON_OPTIONS),
        ),
    )
    # The map is null when an object inside repeats a name.
    scalars_only = F.coalesce(
        ~F.exists(F.map_values(F.col(v)), lambda x: F.coalesce(F.schema_of_variant(x).rlike("^(OBJECT|ARRAY)"), F.lit(False))),
        F.lit(False),
    )
    known = F.array(*[F.lit(f) for f in fields])
    names_ok = F.coalesce(F.forall(F.col(k), lambda n: F.array_contains(known, n)), F.lit(False))
    ok = (
        F.col(value).isNotNull()
        & parsed.isNotNull()
        & parsed[CORRUPT].isNull()
        & names_ok
        & (~looks_nested | scalars_only)
    )
    decoded = F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), *[parsed[f].alias(f) for f in fields])
    return df.withColumn(out, evaluated_once(decoded)).drop(p, k, v)


def evaluated_once(expr: Column) -> Column:
    """``expr`` guarded so that Catalyst computes it in one projection.

    A filter on a decoded field would otherwise be pushed below the decoding
    projection with the parse inlined into it, once per field it reads, which
    also pushes the generated code past the size where whole-stage codegen
    gives up.  The partition id is never negative; being nondeterministic, it
    keeps filters above this projection.
    """
    return F.when(F.spark_partition_id() >= 0, expr)


def parse_local_date_time(text: Column) -> Column:
    """Parse local date-time text strictly; null when it is not a real time.

    Accepts yyyy-MM-ddTHH:mm[:ss[.fraction]] with an optional trailing Z: the
    shape is checked by one regular expression, and Spark's string to
    TIMESTAMP_NTZ cast then rejects impossible dates and times (month 13,
    30 February, hour 24, second 60) and cuts the fraction, without
    rounding, to microseconds.
    """
    return F.when(
        text.rlike(LOCAL_DATE_TIME_PATTERN), F.regexp_replace(text, "Z$", "").try_cast("timestamp_ntz")
    )


def with_decoded_commit(df: DataFrame, value: str = "value", out: str = "commit") -> DataFrame:
    """Add ``out``: a commit-log value decoded into the six commit fields.

    The struct has ``ok`` (the whole value decodes, including its time),
    ``author``, ``local_date_time``, ``sha``, ``language``, ``message`` and
    ``repository``.  Values are unchanged: no trimming or case change.  The
    time is ``localDateTime``, else ``dateTime``; a time that is present but not
    a real local date-time makes the whole record undecodable.
    """
    raw = f"_{out}_raw"
    df = with_strict_object(df, value, COMMIT_FIELDS, raw)
    obj = F.col(raw)
    time_text = F.coalesce(obj["localDateTime"], obj["dateTime"])
    ts = parse_local_date_time(time_text)
    ok = obj["ok"] & (time_text.isNull() | ts.isNotNull())
    return df.withColumn(
        out,
        evaluated_once(F.struct(
            ok.alias("ok"),
            obj["author"].alias("author"),
            ts.alias("local_date_time"),
            obj["sha"].alias("sha"),
            obj["language"].alias("language"),
            obj["message"].alias("message"),
            obj["repository"].alias("repository"),
        )),
    ).drop(raw)


def with_decoded_account(df: DataFrame, value: str = "value", out: str = "req") -> DataFrame:
    """Add ``out``: an account-request line decoded into ``ok``, ``account``
    and ``interval``."""
    return with_strict_object(df, value, ACCOUNT_FIELDS, out)


def local_date_time_text(ts: Column) -> Column:
    """ISO text of a local time: yyyy-MM-ddTHH:mm:ss plus a fraction without
    trailing zeros, only when the time is not whole seconds."""
    return F.regexp_replace(ts.cast("string"), " ", "T")


def encode_commit(
    author: Column,
    local_date_time: Column,
    sha: Column,
    language: Column,
    message: Column,
    repository: Column,
) -> Column:
    """Commit JSON text: the six fields in order, no white space, nulls kept.

    Quote and backslash are escaped, control characters become short escapes
    or \\u00XX, and non-ASCII text stays as it is.
    """
    return F.to_json(
        F.struct(
            author.alias("author"),
            local_date_time_text(local_date_time).alias("localDateTime"),
            sha.alias("sha"),
            language.alias("language"),
            message.alias("message"),
            repository.alias("repository"),
        ),
        {"ignoreNullFields": "false"},
    )
