"""Parse topic records against a contract and split valid from invalid ones.

The parse is Spark's ``from_json`` in PERMISSIVE mode, so it never fails:
member names match fields exactly, the last repeat wins, single quotes are
accepted, trailing text is ignored and unknown members are dropped.  A text
field takes any JSON value (other kinds arrive as compact JSON text), a typed
field whose value has the wrong kind reads NULL, and malformed, empty,
non-object or byte-order-mark-prefixed values leave every field NULL.

A record is valid when every required field is non-NULL after the parse:
``""`` and ``0`` are present, an absent member or ``null`` is missing.

Everything here is a projection or a filter, so validation runs as one
narrow stage with no shuffle; the payload stays nested in one struct column
until the final projection, so payload members named like envelope columns
never clash.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestgate.contracts import Contract
from ingestgate.functions.text import is_unicode_blank, utf8_text

PAYLOAD = "payload"
ERROR_REASON = "Required fields are missing"
ACCEPTED, QUARANTINED = "accepted", "quarantined"
DEAD_LETTER_TABLE = "baddatatable"
_CORRUPT = "_corrupt_record"


def decode(records: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: the binary key and value as UTF-8 text."""
    return records.withColumns({"key_text": utf8_text("key"), "value_text": utf8_text("value")})


def payload_of(value_text: Column, contract: Contract) -> Column:
    """The parsed payload struct of a value text."""
    return F.from_json(value_text, contract.schema)


def parse(records: DataFrame, contract: Contract) -> DataFrame:
    """Add the nested ``payload`` struct (and ``value_text`` if absent).

    The parse is wrapped in a one-element generator so the optimizer keeps a
    single ``from_json`` per row even when later filters and projections refer
    to several payload fields.
    """
    if "value_text" not in records.columns:
        records = records.withColumn("value_text", utf8_text("value"))
    return records.select("*", F.explode(F.array(payload_of(F.col("value_text"), contract))).alias(PAYLOAD))


def field(name: str) -> Column:
    return F.col(PAYLOAD).getField(name)


def missing_fields(contract: Contract) -> Column:
    """Names of the required fields that are NULL, in contract order, joined by ','; '' when none."""
    if not contract.required:
        return F.lit("")
    return F.concat_ws(",", *[F.when(field(name).isNull(), F.lit(name)) for name in contract.required])


def is_valid(contract: Contract) -> Column:
    if not contract.required:
        return F.lit(True)
    return functools.reduce(lambda a, b: a & b, [field(name).isNotNull() for name in contract.required])


def classify(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Add ``missing_fields`` and ``is_valid`` to a parsed DataFrame."""
    return parsed.withColumns({"missing_fields": missing_fields(contract), "is_valid": is_valid(contract)})


def destination(contract: Contract) -> Column:
    """Table a classified record goes to: its own table when valid, else the dead-letter table."""
    return F.when(F.col("is_valid"), F.lit(contract.table)).otherwise(F.lit(DEAD_LETTER_TABLE))


def outcome() -> Column:
    return F.when(F.col("is_valid"), F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED))


def flatten(parsed: DataFrame, contract: Contract, envelope: tuple[str, ...] = ("topic", "partition", "offset")) -> DataFrame:
    """Payload fields as top-level columns beside chosen envelope columns.

    An envelope column whose name a payload field also uses is kept as
    ``envelope_<name>``, so neither is lost or ambiguous.
    """
    names = set(contract.names)
    kept = [F.col(c).alias(f"envelope_{c}" if c in names else c) for c in envelope]
    return parsed.select(*kept, *[field(n).alias(n) for n in contract.names])


def accepted(classified: DataFrame, contract: Contract) -> DataFrame:
    """Valid records as event-table rows: the contract's columns only, in declared order."""
    return classified.where("is_valid").select(*[field(n).alias(n) for n in contract.names])


def now_col(now: dt.datetime | Column | None) -> Column:
    """Processing time: the query's current time, or an injected clock for reproducible runs."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    return F.lit(now).cast("timestamp")


def dead_letter_rows(classified: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Dead-letter projection of (already invalid) records.

    ``json_data_string`` is the raw value text, ``path`` the record key as
    text with its JSON quotes; a NULL key or value becomes ``''`` because the
    dead-letter table's columns are NOT NULL.
    """
    return classified.select(
        F.coalesce(F.col("value_text"), F.lit("")).alias("json_data_string"),
        F.lit(ERROR_REASON).alias("error_reason"),
        F.coalesce(F.col("key_text"), F.lit("")).alias("path"),
        now_col(now).alias("event_time"),
    )


def quarantined(classified: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Invalid records as dead-letter rows: raw text, fixed reason, key text and processing time."""
    if "key_text" not in classified.columns:
        classified = classified.withColumn("key_text", utf8_text("key"))
    return dead_letter_rows(classified.where(~F.col("is_valid")), now)


def error_kind(contract: Contract) -> Column:
    """Finer reason of an invalid record: empty, not_an_object, type_mismatch or missing_required.

    Needs the ``value_text`` column.  Parsing with an all-text schema tells a
    value that is no object at all from one whose typed fields got a value of
    the wrong kind; only contracts with typed fields need that second parse.
    """
    text_parse = F.from_json(
        F.col("value_text"),
        contract.text_schema.add(_CORRUPT, "string"),
        {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"},
    )
    unparseable = text_parse.isNull() | text_parse.getField(_CORRUPT).isNotNull()
    blank = F.col("value_text").isNull() | is_unicode_blank(F.col("value_text"))
    kind = F.when(blank, F.lit("empty")).when(unparseable, F.lit("not_an_object"))
    if contract.has_typed_fields:
        typed_parse = F.from_json(
            F.col("value_text"),
            contract.schema.add(_CORRUPT, "string"),
            {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE"},
        )
        kind = kind.when(typed_parse.getField(_CORRUPT).isNotNull(), F.lit("type_mismatch"))
    return kind.otherwise(F.lit("missing_required"))


def quarantine_detail(classified: DataFrame, contract: Contract) -> DataFrame:
    """Dead-letter rows with their position, the missing required fields and an error kind."""
    if "key_text" not in classified.columns:
        classified = classified.withColumn("key_text", utf8_text("key"))
    return classified.where(~F.col("is_valid")).select(
        "topic",
        "partition",
        "offset",
        F.coalesce(F.col("key_text"), F.lit("")).alias("path"),
        "missing_fields",
        error_kind(contract).alias("error_kind"),
    )
