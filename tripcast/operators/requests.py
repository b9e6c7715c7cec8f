"""Raw prediction requests: recognise JSON objects, parse and type their nine fields.

Each body is trimmed of surrounding white space, put into one JSON array before a
marker object, and read with a single ``from_json``. The marker names a hash of
the body, so no body can hold it: a body is one JSON object only if exactly two
elements come back and the second is the marker. Trailing text, a cut off object,
an empty line or a bare value all fail; repeated field names do not.

Field names match exactly (case counts); order and extra fields do not matter.
The fields are read into a struct of strings, which
keeps each JSON value as its text (a number token, the contents of a string,
or ``true``). Each field is then read from that text and read by the strict
number rules of :mod:`tripcast.functions.numbers`, so ``10``, ``10.0`` and
``"10"`` are all the integer 10 while ``10.5``, ``"ten"``, ``null``, ``true``,
``"NaN"`` and 33-bit integers fail. No range is checked: hour 99 is valid.
Everything runs as built-in expressions inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripcast import schema as S
from tripcast.functions.numbers import finite_double, int32, number_from_text

NOT_AN_OBJECT = "body is not one JSON object"
MARKER = "end_of_request"

JSON_WHITESPACE = " \t\n\r"


def _trimmed(body: Column) -> Column:
    """The body without surrounding JSON white space (space, tab, line feed, carriage return)."""
    return F.btrim(body, F.lit(JSON_WHITESPACE))


def _with_object(df: DataFrame) -> DataFrame:
    """Add ``_x``, the body's fields as text, and ``is_object``."""
    fields = T.StructType([T.StructField(name, T.StringType()) for name in [*S.REQUEST_FIELDS, MARKER]])
    marked = df.withColumn("_t", _trimmed(F.col("body"))).withColumn("_m", F.xxhash64("_t").cast("string"))
    text = F.concat(F.lit("["), F.col("_t"), F.lit(f',{{"{MARKER}":"'), F.col("_m"), F.lit('"}]'))
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    staged = marked.withColumn("_a", F.from_json(text, T.ArrayType(fields), strict))
    is_object = (
        F.col("_t").startswith("{") & (F.size("_a") == 2) & F.get("_a", F.lit(0)).isNotNull()
        & (F.get("_a", F.lit(1))[MARKER] == F.col("_m"))
    )
    return staged.withColumn("is_object", F.coalesce(is_object, F.lit(False))).withColumn("_x", F.get("_a", F.lit(0)))


def scan_requests(df: DataFrame) -> DataFrame:
    """Every request line unchanged, with ``is_object``: true when the trimmed body is one JSON object."""
    return _with_object(df).select("request_id", "received_at", "body", "is_object")


def parse_requests(df: DataFrame) -> DataFrame:
    """Every request line with its body, typed fields, ``is_valid`` and ``errors`` (null when valid)."""
    staged = _with_object(df)
    numbers = staged.select(
        "request_id",
        "received_at",
        "body",
        "is_object",
        *[number_from_text(F.col(f"_x.{name}")).alias(f"_n_{name}") for name in S.REQUEST_FIELDS],
    )
    typed = numbers.select(
        "request_id",
        "received_at",
        "body",
        "is_object",
        *[
            F.when(
                F.col("is_object"),
                (int32 if name in S.REQUEST_INT_FIELDS else finite_double)(F.col(f"_n_{name}")),
            ).alias(name)
            for name in S.REQUEST_FIELDS
        ],
    )
    problems = [
        F.when(
            F.col(name).isNull(),
            F.lit(f"{name}: missing or not a usable {'whole 32-bit number' if name in S.REQUEST_INT_FIELDS else 'finite number'}"),
        )
        for name in S.REQUEST_FIELDS
    ]
    valid = F.col("is_object")
    for name in S.REQUEST_FIELDS:
        valid = valid & F.col(name).isNotNull()
    errors = F.when(~F.col("is_object"), F.lit(NOT_AN_OBJECT)).otherwise(F.concat_ws("; ", *problems))
    return typed.select(
        "request_id",
        "received_at",
        "body",
        *S.REQUEST_FIELDS,
        valid.alias("is_valid"),
        F.when(~valid, errors).alias("errors"),
    )


def validate_requests(df: DataFrame) -> DataFrame:
    """One row per request: ids, the nine typed fields (null where a field fails), ``is_valid``, ``errors``."""
    return parse_requests(df).drop("body")


def request_rejects(parsed: DataFrame) -> DataFrame:
    """The requests that failed validation, raw body kept, with the reason."""
    return parsed.where(~F.col("is_valid")).select(
        "request_id", "received_at", "body", F.col("errors").alias("reason")
    )


def valid_requests(parsed: DataFrame) -> DataFrame:
    """The requests that passed validation: request id and the nine typed fields."""
    return parsed.where(F.col("is_valid")).select("request_id", *S.REQUEST_FIELDS)
