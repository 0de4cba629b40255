"""Profiles of raw payload members: names the contract drops, names written twice, and value kinds.

Member names come from reading the value as a map, which takes it the same way as the contract parse does and
keeps names as written, repeats included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestgate.contracts import Contract
from ingestgate.functions.times import utc_date
from ingestgate.sources.topics import RECORD_ID

def member_names(value_text: Column) -> Column:
    """Top-level member names of a value in written order, repeats kept; NULL when it is no object."""
    return F.map_keys(F.from_json(value_text, "map<string,string>"))


def unknown_members(records: DataFrame, contract: Contract) -> DataFrame:
    """Top-level member names no contract field equals exactly, with the records having them.

    ``case_variant_of`` names the contract field equal to the member when
    letter case is ignored, the first in declared order if there are several.
    A name repeated within one record counts once.
    """
    names = records.select(*RECORD_ID, F.array_distinct(member_names(F.col("value_text"))).alias("names")).distinct()
    members = names.select(F.explode("names").alias("member_name")).where(~F.col("member_name").isin(*contract.names))
    counts = members.groupBy("member_name").agg(F.count(F.lit(1)).alias("n_records"))
    fields = {n.lower(): n for n in reversed(contract.names)}
    lowered = F.create_map(*[F.lit(x) for pair in fields.items() for x in pair])
    return counts.withColumn("case_variant_of", F.element_at(lowered, F.lower(F.col("member_name"))))


def repeated_members(records: DataFrame) -> DataFrame:
    """Records whose value names one top-level member more than once, with the number of occurrences.

    Counting happens inside each record with array functions, so nothing is
    shuffled beyond the record de-duplication.
    """
    names = records.select(*RECORD_ID, member_names(F.col("value_text")).alias("names"))
    names = names.where(F.size("names") > F.size(F.array_distinct("names"))).distinct()
    counted = F.transform(
        F.array_distinct("names"),
        lambda n: F.struct(n.alias("member_name"), F.size(F.filter("names", lambda m: m == n)).alias("n_occurrences")),
    )
    repeated = F.filter(counted, lambda s: s["n_occurrences"] >= 2)
    return names.select(*RECORD_ID, F.inline(repeated))


def value_kind(value: Column) -> Column:
    """Kind of a VARIANT value: string, number, boolean, object, array or null; NULL when there is no value."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", "string")
        .when(kind == "VOID", "null")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.isNotNull(), "number")
    )


def member_kinds(records: DataFrame) -> DataFrame:
    """Per topic and UTC day of record time, the names and value kinds of top-level members, with their records.

    A name repeated in a record counts once, with its last value.  As for :func:`value_kind_codes`, objects inside may
    repeat a name only while ``spark.sql.variant.allowDuplicateKeys`` is on.
    """
    members = F.map_entries(F.from_json(F.col("value_text"), "map<string,variant>"))
    kinds = F.transform(members, lambda m: F.struct(m["key"].alias("member_name"), F.coalesce(value_kind(m["value"]), F.lit("null")).alias("json_kind")))
    rows = records.select(*RECORD_ID, utc_date(F.col("timestamp")).alias("record_date"), kinds.alias("kinds")).distinct()
    names = F.transform("kinds", lambda k: k["member_name"])
    once = rows.where(F.size("kinds") == F.size(F.array_distinct(names))).select("topic", "record_date", F.inline("kinds"))
    repeated = rows.where(F.size("kinds") > F.size(F.array_distinct(names))).select(*RECORD_ID, "record_date", F.posexplode("kinds").alias("at", "kind"))
    last = repeated.groupBy(*RECORD_ID, "record_date", F.col("kind.member_name").alias("member_name")).agg(F.max_by("kind.json_kind", "at").alias("json_kind"))
    every = once.unionByName(last.select(*once.columns))
    return every.groupBy("topic", "record_date", "member_name", "json_kind").agg(F.count(F.lit(1)).alias("n_records"))


def value_kind_codes(records: DataFrame, contract: Contract) -> DataFrame:
    """``code, n_records``: two letters per contract field for the type of value it holds, and the records alike in all.

    The payload is parsed once with every contract field typed as VARIANT, so each field keeps the JSON value
    that the contract parse reads (the last repeat wins, NaN is a number).  The letters begin the name of the
    VARIANT's type, ``--`` if there is none.  Objects inside may repeat a name only if
    ``spark.sql.variant.allowDuplicateKeys`` is on while this runs.
    """
    variants = F.from_json(
        F.col("value_text"), T.StructType([T.StructField(n, T.VariantType()) for n in contract.names])
    )
    # The one-element generator keeps a single parse: without it the optimizer
    # prunes the schema per referenced field and parses the value once per field.
    parsed = records.select(*RECORD_ID, F.explode(F.array(variants)).alias("v"))
    letters = [F.coalesce(F.substring(F.schema_of_variant(F.col("v")[n]), 1, 2), F.lit("--")) for n in contract.names]
    codes = parsed.select(*RECORD_ID, F.concat(*letters).alias("code")).distinct()
    return codes.groupBy("code").agg(F.count(F.lit(1)).alias("n_records"))


def field_value_kinds(codes: DataFrame, contract: Contract) -> DataFrame:
    """Records per contract field and kind of value, strings and null left out, from the codes of all records."""
    fields = F.array(*[F.struct(F.lit(n).alias("field_name"), F.lit(2 * i + 1).alias("at")) for i, n in enumerate(contract.names)])
    letters = codes.select("n_records", "code", F.inline(fields)).withColumn("type", F.expr("substring(code, at, 2)"))
    kind = F.when(F.col("type") == "OB", "object").when(F.col("type") == "AR", "array").when(F.col("type") == "BO", "boolean").otherwise("number")
    found = letters.where(~F.col("type").isin("--", "ST", "VO")).groupBy("field_name", kind.alias("json_kind"))
    return found.agg(F.sum("n_records").alias("n_records"))
