"""Decoding, validating and encoding the JSON payloads of the change topic.

Each message value is a UTF-8 JSON object with the fields taskNo, status,
operator, department, active and changeDt.  Producers are not uniform, so the
decoder is lenient the same way everywhere:

* the payload must start with one JSON object; text after it is ignored;
* fields match by exact, case-sensitive name, unknown ones are ignored and a
  repeated name keeps its last value;
* numbers may be quoted; status and department take the integer part, and
  status must fit a signed byte;
* active is true, false, their quoted forms, or a number (non-zero is true);
* operator and taskNo are strings, or a number as its text (a boolean, object
  or array gives null);
* changeDt is ``yyyy-MM-dd HH:mm:ss`` after trimming spaces, a real calendar
  time, else null.

Everything is built from ``from_json`` and SQL expressions, so decoding runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.functions.timefn import parse_change_time
from taskpulse.schema import WIRE_FIELDS

_CORRUPT = "_corrupt_record"
# Every field is read as text and converted afterwards: a typed schema would
# refuse quoted numbers and numeric booleans.
WIRE_TEXT_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in WIRE_FIELDS] + [T.StructField(_CORRUPT, T.StringType())]
)
JSON_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
}

DECODED_COLUMNS = ["parsed", "task_no", "status", "operator", "department", "active", "change_dt"]


def payload_text(value: str = "value") -> Column:
    return F.col(value).cast("string")


def is_null_literal(value: str = "value") -> Column:
    """The payload is exactly the JSON literal ``null``: such records are skipped."""
    return F.coalesce(payload_text(value) == F.lit("null"), F.lit(False))


def _to_number(text: Column) -> Column:
    """A number, quoted or not, of any size; other texts that a cast would take, such as ``NaN`` or ``1d``, give null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"), trimmed.try_cast("double"))


def _integer_part(text: Column, target: T.DataType) -> Column:
    """Integer part of a JSON number or quoted number; null when out of range."""
    return _to_number(text).try_cast(target)


def _read_as(payload: Column, name: str, kind: str) -> Column:
    """The top-level field if its JSON value is of this type, else null."""
    return F.from_json(payload, f"`{name}` {kind}", {"allowSingleQuotes": "false"}).getField(name)


def _is_composite_or_flag(text: Column, payload: Column, name: str) -> Column:
    """Whether a field is a JSON boolean, object or array.

    The all-text reading returns these as their JSON text, which a string could
    also spell.  Only for such rare texts is the payload read once more.
    """
    return (F.when(text.isin("true", "false"), _read_as(payload, name, "boolean").isNotNull())
            .when(text.startswith("{"), _read_as(payload, name, "map<string,string>").isNotNull())
            .when(text.startswith("["), _read_as(payload, name, "array<string>").isNotNull())
            .otherwise(F.lit(False)))


def _text_field(text: Column, payload: Column, name: str) -> Column:
    """A string field, or a number as it is written; a JSON boolean, object or array gives null.

    The all-text reading rewrites numbers with a fraction or an exponent, so
    for texts that look like one the written form is taken from the payload.
    """
    number = _read_as(payload, name, "double")
    written = F.regexp_extract_all(payload, F.lit(f'"{name}"' + r"\s*:\s*(-?\d[\d.eE+-]*)"), F.lit(1))
    same = F.try_element_at(F.filter(written, lambda x: x.try_cast("double") == number), F.lit(-1))
    return (F.when(text.rlike(r"^-?\d+\.\d+(E-?\d+)?\z"), F.coalesce(same, text))
            .when(~_is_composite_or_flag(text, payload, name), text))


def _string_field(text: Column, payload: Column, name: str) -> Column:
    """A string field; any other JSON value gives null."""
    number = F.when(_to_number(text).isNotNull(), _read_as(payload, name, "double").isNotNull()).otherwise(F.lit(False))
    return F.when(~number & ~_is_composite_or_flag(text, payload, name), text)


def _active(text: Column) -> Column:
    number = _to_number(text)
    return (F.when(text == F.lit("true"), F.lit(True))
            .when(text == F.lit("false"), F.lit(False))
            .when(number.isNotNull(), number != F.lit(0)))


def decode_payloads(records: DataFrame, value: str = "value", keep: list[str] | None = None,
                    with_raw_time: bool = False) -> DataFrame:
    """Add ``parsed`` and the six typed change fields decoded from ``value``.

    ``parsed`` is false for payloads that are not UTF-8 text starting with a
    JSON object (empty, truncated, single-quoted, arrays, invalid bytes); all
    six fields are null then.  Literal ``null`` payloads are not filtered
    here; see :func:`is_null_literal`.  ``with_raw_time`` also keeps a
    changeDt string as sent, as ``change_dt_raw``.
    """
    keep = list(records.columns) if keep is None else keep
    text = payload_text(value)
    # Parsed in a step of its own: conditions on the parser's result would each run it again.
    read = records.select(*keep, F.from_json(text, WIRE_TEXT_SCHEMA, JSON_READ_OPTIONS).alias("_wire"), text.alias("_text"))
    staged = read.select(
        *keep,
        (F.col("_text").isNotNull() & F.is_valid_utf8("_text") & F.col("_wire").isNotNull()
         & F.col("_wire").getField(_CORRUPT).isNull()).alias("parsed"),
        "_wire",
        "_text",
    )

    def field(name: str) -> Column:
        return F.when(F.col("parsed"), F.col("_wire").getField(name))

    return staged.select(
        *keep,
        "parsed",
        _text_field(field("taskNo"), F.col("_text"), "taskNo").alias("task_no"),
        _integer_part(field("status"), T.ByteType()).alias("status"),
        _text_field(field("operator"), F.col("_text"), "operator").alias("operator"),
        _integer_part(field("department"), T.IntegerType()).alias("department"),
        _active(field("active")).alias("active"),
        parse_change_time(field("changeDt")).alias("change_dt"),
        *([_string_field(field("changeDt"), F.col("_text"), "changeDt").alias("change_dt_raw")] if with_raw_time else []),
    )


def reject_reason() -> Column:
    """The first reason a decoded record is refused, or null when it is valid.

    The job cannot place a change without its time, flag, status and
    department; task number and operator may be null or empty.
    """
    return (F.when(~F.col("parsed"), F.lit("malformed"))
            .when(F.col("change_dt").isNull(), F.lit("change_dt"))
            .when(F.col("active").isNull(), F.lit("active"))
            .when(F.col("status").isNull(), F.lit("status"))
            .when(F.col("department").isNull(), F.lit("department")))


def encode_change() -> Column:
    """A typed change as its JSON payload text; null columns leave their field out."""
    return F.to_json(
        F.struct(
            F.col("task_no").alias("taskNo"),
            F.col("status").alias("status"),
            F.col("operator").alias("operator"),
            F.col("department").alias("department"),
            F.col("active").alias("active"),
            F.col("change_dt").alias("changeDt"),
        ),
        {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "ignoreNullFields": "true"},
    )
