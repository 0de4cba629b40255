"""Validation reports over one topic: outcomes, missing fields, dead-letter rows and profiles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestgate.contracts import Contract, contract_for_topic, load_contracts, spark_type_name_col, table_for_topic_col
from ingestgate.functions.text import is_unicode_blank, strip_unicode_space
from ingestgate.functions.times import event_timestamp, seconds_between, utc_date
from ingestgate.operators import payload_profile as P
from ingestgate.operators.skew import without_copies
from ingestgate.operators.validate import (
    DEAD_LETTER_TABLE,
    PAYLOAD,
    accepted,
    classify,
    dead_letter_rows,
    decode,
    error_kind,
    field,
    flatten,
    outcome,
    parse,
)
from ingestgate.plans.common import EVENT_TOPIC, topic_contract, topic_records, validated
from ingestgate.session import fresh_work_dir
from ingestgate.sources.tables import read_table
from ingestgate.sources.topics import RECORD_ID

# Relative standard deviation of the distinct-device sketch (about 1%).
DEVICE_SKETCH_RSD = 0.01
# Rank accuracy of the lateness quantile sketch: error at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def validation_outcome_counts(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """How many records pass the contract, and which required fields the others miss."""
    return (
        validated(spark, data_dir, topic)
        .groupBy(outcome().alias("outcome"), "missing_fields")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def required_fields_check(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Each record with the required fields it lacks after parsing and its validity."""
    return validated(spark, data_dir, topic).select(*RECORD_ID, "missing_fields", "is_valid")


def missing_field_counts(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Per required field, how many records lack it; zero counts included."""
    contract = topic_contract(spark, data_dir, topic)
    names = list(contract.required)
    missing = F.split(F.col("missing_fields"), ",")
    totals = validated(spark, data_dir, topic, contract=contract).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.count_if(F.array_contains(missing, F.lit(n))).alias(f"m{i}") for i, n in enumerate(names)],
    )
    if not names:
        return spark.createDataFrame([], "field_name string, n_missing bigint, n_records bigint")
    pairs = [x for i, n in enumerate(names) for x in (F.lit(n), F.col(f"m{i}"))]
    return totals.select(F.stack(F.lit(len(names)), *pairs).alias("field_name", "n_missing"), "n_records")


def dead_letter_key_counts(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Invalid records per key text, the value the dead-letter table stores as ``path``."""
    return (
        validated(spark, data_dir, topic, {"path": F.coalesce(F.col("key_text"), F.lit(""))})
        .where(~F.col("is_valid"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n_records"))
    )


def quarantine_invalid(
    spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC, now: dt.datetime | None = None
) -> DataFrame:
    """Dead-letter rows of the invalid records: raw text, fixed reason, key text and processing time."""
    rows = validated(spark, data_dir, topic, {"key_text": F.col("key_text"), "value_text": F.col("value_text")})
    return dead_letter_rows(rows.where(~F.col("is_valid")), now)


def quarantine_detail(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Dead-letter rows with position, missing required fields and error kind."""
    contract = topic_contract(spark, data_dir, topic)
    rows = validated(
        spark,
        data_dir,
        topic,
        {"path": F.coalesce(F.col("key_text"), F.lit("")), "error_kind": error_kind(contract)},
        contract=contract,
    )
    return rows.where(~F.col("is_valid")).select(*RECORD_ID, "path", "missing_fields", "error_kind")


def parse_payload(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """The parsed payloads in long form: one row per record and non-NULL contract field."""
    contract = topic_contract(spark, data_dir, topic)
    records = without_copies(topic_records(spark, data_dir, topic).select(*RECORD_ID, "value"), RECORD_ID)
    pairs = F.array(
        *[F.struct(F.lit(n).alias("field_name"), field(n).cast("string").alias("field_value")) for n in contract.names]
    )
    return parse(records, contract).select(
        *RECORD_ID, F.inline(F.filter(pairs, lambda p: p["field_value"].isNotNull()))
    )


def event_time_parse_check(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Each record's event_time text and the instant it reads as; NULL exposes unreadable text."""
    rows = validated(spark, data_dir, topic, {"event_time_text": field("event_time")})
    return rows.where(F.col("event_time_text").isNotNull()).select(
        *RECORD_ID, "event_time_text", event_timestamp(F.col("event_time_text")).alias("event_ts")
    )


def _valid_timed(spark: SparkSession, data_dir: str, topic: str, extra: dict | None = None) -> DataFrame:
    cols = {"event_ts": event_timestamp(field("event_time")), "record_ts": F.col("timestamp"), **(extra or {})}
    return validated(spark, data_dir, topic, cols).where("is_valid")


def event_lateness(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """How long after its own event_time each valid record was produced (negative when ahead)."""
    return (
        _valid_timed(spark, data_dir, topic)
        .where(F.col("event_ts").isNotNull())
        .select(
            *RECORD_ID,
            "event_ts",
            "record_ts",
            seconds_between(F.col("record_ts"), F.col("event_ts")).alias("lateness_seconds"),
        )
    )


def lateness_band(lateness):
    return (
        F.when(lateness.isNull(), "unreadable")
        .when(lateness < 0, "ahead")
        .when(lateness < 60, "under_1m")
        .when(lateness < 3600, "1m_to_1h")
        .when(lateness < 86400, "1h_to_1d")
        .otherwise("over_1d")
    )


def late_event_counts(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Valid events per lateness band between event_time and record time."""
    rows = _valid_timed(spark, data_dir, topic)
    band = lateness_band(seconds_between(F.col("record_ts"), F.col("event_ts")))
    return rows.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_records"))


def approx_lateness_quantiles(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lateness among valid records with a readable time."""
    lateness = seconds_between(F.col("record_ts"), F.col("event_ts"))
    q = F.percentile_approx(lateness, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        _valid_timed(spark, data_dir, topic)
        .where(F.col("event_ts").isNotNull())
        .agg(F.count(F.lit(1)).alias("n_records"), q.alias("q"))
        .select("n_records", *[F.col("q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )


def accepted_events_per_app_day(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Daily event counts per app and event name among valid records (retried copies count)."""
    rows = validated(
        spark,
        data_dir,
        topic,
        {
            "bundle_id": field("bundle_id"),
            "event_name": field("event_name"),
            "event_date": utc_date(event_timestamp(field("event_time"))),
        },
    )
    return (
        rows.where("is_valid")
        .groupBy("bundle_id", "event_name", "event_date")
        .agg(F.count(F.lit(1)).alias("n_events"))
    )


def approx_distinct_devices_per_app(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Approximate number of distinct appsflyer_id per app among valid records.

    A distinct count does not change when a record is landed twice, so this
    skips the de-duplication shuffle and runs as one sketch aggregation with a
    map-side partial step; a hot app costs one sketch per task, not a hot reducer.
    """
    contract = topic_contract(spark, data_dir, topic).with_fields(("bundle_id", "appsflyer_id"))
    parsed = classify(parse(decode(topic_records(spark, data_dir, topic)), contract), contract)
    return (
        parsed.where("is_valid")
        .groupBy(field("bundle_id").alias("bundle_id"))
        .agg(F.approx_count_distinct(field("appsflyer_id"), DEVICE_SKETCH_RSD).alias("approx_devices"))
    )


def optional_field_fill_rates(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """How often each optional contract field is filled, and blank, among valid records.

    Each record becomes one short code string: ``R`` (the record itself), then
    a character per optional field (``0`` absent, ``1`` filled, ``2`` filled
    but blank), so the de-duplication shuffles a few bytes per record.  Valid
    records' codes are expanded by position and counted in one aggregation
    with a map-side partial step; the result has one row per field.
    """
    contract = topic_contract(spark, data_dir, topic)
    names = list(contract.optional)
    code = F.concat(
        F.lit("R"),
        *[
            F.when(field(n).isNull(), F.lit("0"))
            .when(is_unicode_blank(field(n).cast("string")), F.lit("2"))
            .otherwise(F.lit("1"))
            for n in names
        ],
    )
    valid = validated(spark, data_dir, topic, {"code": code}, contract=contract, fields=None).where("is_valid")
    codes = valid.groupBy("code").agg(F.count(F.lit(1)).alias("n"))
    chars = codes.select("n", F.posexplode(F.split(F.col("code"), "")).alias("i", "c")).where(F.col("i") <= len(names))
    counts = chars.groupBy("i").agg(
        F.sum(F.when(F.col("c") != "0", F.col("n")).otherwise(0)).alias("n_present"),
        F.sum(F.when(F.col("c") == "2", F.col("n")).otherwise(0)).alias("n_blank"),
    )
    fields = spark.createDataFrame([(0, None)] + [(i + 1, n) for i, n in enumerate(names)], "i int, field_name string")
    # One row per field: a window over it is cheap.
    n_valid = F.max(F.when(F.col("i") == 0, F.col("n_present"))).over(Window.partitionBy())
    n_present = F.coalesce("n_present", F.lit(0))
    return (
        fields.join(counts, "i", "left")
        .select("i", "field_name", n_present.alias("n_present"), F.coalesce("n_blank", F.lit(0)).alias("n_blank"), n_valid.alias("n_valid"))
        .where(F.col("i") > 0)
        .select("field_name", "n_present", "n_blank", (F.col("n_present") / F.col("n_valid")).alias("fill_rate"))
    )


def required_field_impact(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Per app and optional field, how many valid records would fail if that field alone were required too.

    Each record becomes one character for each optional field before records are told apart, and counts per app
    become rows only after they are added up.
    """
    contract = topic_contract(spark, data_dir, topic)
    names = contract.optional
    if not names:
        return spark.createDataFrame([], "bundle_id string, field_name string, n_accepted bigint, n_invalid bigint")
    lacks = F.concat(*[F.when(field(n).isNull(), "1").otherwise("0") for n in names])
    rows = validated(spark, data_dir, topic, {"bundle_id": field("bundle_id"), "lacks": lacks}, fields=None).where("is_valid")
    counts = [F.count_if(F.substring("lacks", i, 1) == "1") for i in range(1, len(names) + 1)]
    per_app = rows.groupBy("bundle_id").agg(F.count("*").alias("n_accepted"), F.array(*counts).alias("n"))
    fields = F.arrays_zip(F.array(*map(F.lit, names)).alias("field_name"), F.col("n").alias("n_invalid"))
    return per_app.select("bundle_id", "n_accepted", F.inline(fields)).select("bundle_id", "field_name", "n_accepted", "n_invalid")


def event_name_variants(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Event names of valid records that differ only by letter case or surrounding white space."""
    rows = validated(spark, data_dir, topic, {"event_name": field("event_name")}).where("is_valid")
    counts = rows.groupBy(F.lower(strip_unicode_space(F.col("event_name"))).alias("normalized_name"), "event_name").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normalized_name"))
    return counts.withColumn("n_spellings", spellings).where("n_spellings >= 2").drop("n_spellings")


def route_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's destination table (hyphens removed) and whether that table has a contract."""
    records = topic_records(spark, data_dir).select(*RECORD_ID).distinct()
    per_topic = records.groupBy("topic").agg(F.count(F.lit(1)).alias("n_records"))
    declared = read_table(spark, data_dir, "contract_fields").select("table_name").distinct()
    routed = per_topic.withColumn("table_name", table_for_topic_col(F.col("topic")))
    return routed.join(
        declared.withColumn("has_contract", F.lit(True)), "table_name", "left"
    ).select("topic", "table_name", F.coalesce("has_contract", F.lit(False)).alias("has_contract"), "n_records")


def parse_typed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each contract's parse schema: the column type of every declared field and whether it is required."""
    fields = read_table(spark, data_dir, "contract_fields").where(~F.col("primary_key"))
    return fields.select(
        "table_name",
        "field_name",
        "ordinal",
        spark_type_name_col(F.col("declared_type")).alias("column_type"),
        "required",
    )


def unknown_payload_keys(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Top-level member names the contract drops, with counts, flagging case variants of contract fields."""
    contract = topic_contract(spark, data_dir, topic)
    records = decode(topic_records(spark, data_dir, topic))
    return P.unknown_members(records, contract).select("member_name", "n_records", "case_variant_of")


REPEATED_NAMES = "spark.sql.variant.allowDuplicateKeys"


def written_with_repeated_names(counts: DataFrame) -> DataFrame:
    """A small summary of payloads in which objects may repeat a name, written now, as the setting counts while it is made."""
    spark = counts.sparkSession
    folder, before = fresh_work_dir(spark, "value-kinds"), spark.conf.get(REPEATED_NAMES, "false")
    spark.conf.set(REPEATED_NAMES, "true")
    try:
        counts.write.parquet(folder)
    finally:
        spark.conf.set(REPEATED_NAMES, before)
    return spark.read.parquet(folder)


def ascii_lower(name: Column) -> Column:
    return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def contract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member names and value kinds seen per topic and day, and which names could become new optional fields."""
    found = written_with_repeated_names(P.member_kinds(decode(topic_records(spark, data_dir))))
    declared = read_table(spark, data_dir, "contract_fields").unionByName(read_table(spark, data_dir, "store_contract_fields"))
    exact = declared.where(~F.col("primary_key")).select("table_name", F.col("field_name").alias("member_name"), F.lit(True).alias("is_declared")).distinct()
    alike = declared.select("table_name", ascii_lower(F.col("field_name")).alias("lower"), F.lit(True).alias("alike")).distinct()
    filled = found.where("json_kind != 'null'").select("topic", "member_name", F.lit(True).alias("filled")).distinct()
    rows = found.withColumns({"table_name": table_for_topic_col(F.col("topic")), "lower": ascii_lower(F.col("member_name"))})
    rows = rows.join(exact, ["table_name", "member_name"], "left").join(alike, ["table_name", "lower"], "left").join(filled, ["topic", "member_name"], "left")
    proposed = F.col("alike").isNull() & F.col("filled").isNotNull()
    return rows.select(
        "topic", "record_date", "member_name", "json_kind", "n_records", F.col("is_declared").isNotNull().alias("is_declared"), proposed.alias("is_proposed")
    )


def non_string_field_values(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Contract text fields that received numbers, booleans, objects or arrays, counted per field and kind."""
    contract = topic_contract(spark, data_dir, topic)
    codes = written_with_repeated_names(P.value_kind_codes(decode(topic_records(spark, data_dir, topic)), contract))
    return P.field_value_kinds(codes, contract)


def flatten_payload(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Every record's parsed payload as top-level columns beside its topic, partition and offset."""
    contract = topic_contract(spark, data_dir, topic)
    records = without_copies(topic_records(spark, data_dir, topic).select(*RECORD_ID, "value"), RECORD_ID)
    return flatten(parse(records, contract), contract)


def accept_valid(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Valid records as event-table rows: the contract's columns only, in declared order."""
    contract = topic_contract(spark, data_dir, topic)
    records = without_copies(topic_records(spark, data_dir, topic).select(*RECORD_ID, "value"), RECORD_ID)
    return accepted(classify(parse(records, contract), contract), contract)


def bundle_quality_daily(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Per sender key and UTC day of record time: accepted and quarantined records, and the commonest missing set.

    The key text identifies the sending app even when the payload is broken.
    Counting is two aggregations with map-side partial steps, so a sender
    holding a large share of records is combined before each shuffle.
    """
    rows = validated(
        spark,
        data_dir,
        topic,
        {"app_key": F.coalesce(F.col("key_text"), F.lit("")), "day": utc_date(F.col("timestamp"))},
    )
    per_set = rows.groupBy("app_key", "day", "is_valid", "missing_fields").agg(F.count(F.lit(1)).alias("n"))
    worst = F.when(~F.col("is_valid"), F.struct((-F.col("n")).alias("neg"), F.col("missing_fields").alias("m")))
    out = per_set.groupBy("app_key", "day").agg(
        F.sum("n").alias("n_records"),
        F.sum(F.when(F.col("is_valid"), F.col("n")).otherwise(0)).alias("n_accepted"),
        F.sum(F.when(~F.col("is_valid"), F.col("n")).otherwise(0)).alias("n_quarantined"),
        F.min(worst).alias("worst"),
    )
    return out.select(
        "app_key",
        "day",
        "n_records",
        "n_accepted",
        "n_quarantined",
        F.col("worst.m").alias("top_missing_fields"),
        (-F.col("worst.neg")).alias("top_missing_records"),
    )


def validate_topics(records: DataFrame, contracts: dict, topic_names: list[str]) -> DataFrame:
    """Validate several topics, each against its own contract, and split valid from invalid records.

    One row per distinct record: ``topic, partition, offset, table_name,
    destination, missing_fields``.  Every topic must have a contract; the
    check happens before any record is read.

    All topics are read in one pass.  Each value is parsed once for each type that a required field has, whatever topic it came from,
    and the contracts are data: a row for each topic with the fields that it needs.
    """
    spark = records.sparkSession
    resolved = {t: contract_for_topic(contracts, t) for t in topic_names}
    needed = {(f.spark_type.simpleString(), f.name): f for c in resolved.values() for f in c.fields if f.required}
    parsed = decode(records.where(F.col("topic").isin(list(resolved)))).select(*RECORD_ID, "value_text")
    present = []
    for kind in sorted({kind for kind, _ in needed}):
        fields = tuple(f for (k, _), f in needed.items() if k == kind)
        parsed = parse(parsed, Contract("", fields)).withColumnRenamed(PAYLOAD, f"as_{kind}")
        present += [x for f in fields for x in (F.lit(f"{kind} {f.name}"), F.col(f"as_{kind}").getField(f.name).isNotNull())]
    rows = [(t, c.table, [(f"{f.spark_type.simpleString()} {f.name}", f.name) for f in c.fields if f.required]) for t, c in resolved.items()]
    declared = spark.createDataFrame(rows, "topic string, table_name string, needed array<struct<typed: string, name: string>>")
    found = F.create_map(*present) if present else F.lit(None).cast("map<string,boolean>")
    checked = parsed.withColumn("found", found).join(F.broadcast(declared), "topic")
    missing = F.filter("needed", lambda f: ~F.element_at("found", f["typed"]))
    checked = checked.withColumn("missing_fields", F.array_join(F.transform(missing, lambda f: f["name"]), ","))
    target = F.when(F.col("missing_fields") == "", F.col("table_name")).otherwise(F.lit(DEAD_LETTER_TABLE))
    return checked.select(*RECORD_ID, "table_name", target.alias("destination"), "missing_fields").distinct()


NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def revenue_per_media_source(spark: SparkSession, data_dir: str, topic: str = EVENT_TOPIC) -> DataFrame:
    """Events and revenue per app, day and media source; a record that a producer sent again counts once.

    Records with equal key and value are one event.  A record without a key stands for itself.
    """
    revenue = F.when(field("event_revenue_usd").rlike(NUMBER), field("event_revenue_usd").cast("double")).otherwise(0.0)
    itself = F.concat_ws(":", "partition", "offset")
    columns = {
        "event": F.coalesce(F.sha2(F.concat(F.sha2("key", 256), F.sha2("value", 256)), 256), itself),
        "bundle_id": field("bundle_id"),
        "event_date": utc_date(event_timestamp(field("event_time"))),
        "media_source": field("media_source"),
        "revenue": revenue,
    }
    valid = validated(spark, data_dir, topic, columns, fields=("event_revenue_usd", "event_time", "media_source")).where("is_valid")
    events = valid.select(*columns).distinct()
    return events.groupBy("bundle_id", "event_date", "media_source").agg(F.count("*").alias("n_events"), F.sum("revenue").alias("revenue_usd"))


STORE_TOPICS = ("google-play-store-transaction", "apple-store-transaction")


def validate_store_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the two store-transaction topics against their own contracts, which have a table of their own."""
    contracts = load_contracts(read_table(spark, data_dir, "store_contract_fields"))
    return validate_topics(topic_records(spark, data_dir), contracts, list(STORE_TOPICS))


JOBS = (
    validation_outcome_counts,
    required_fields_check,
    missing_field_counts,
    dead_letter_key_counts,
    quarantine_invalid,
    quarantine_detail,
    parse_payload,
    event_time_parse_check,
    event_lateness,
    late_event_counts,
    approx_lateness_quantiles,
    accepted_events_per_app_day,
    approx_distinct_devices_per_app,
    optional_field_fill_rates,
    event_name_variants,
    route_to_table,
    parse_typed_columns,
    unknown_payload_keys,
    non_string_field_values,
    bundle_quality_daily,
    flatten_payload,
    accept_valid,
)
