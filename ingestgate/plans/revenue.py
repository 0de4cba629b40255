"""Revenue as events report it, against what the stores sold."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestgate.contracts import Contract, Field, load_contracts, table_for_topic
from ingestgate.functions.times import utc_date
from ingestgate.operators.validate import field
from ingestgate.plans.common import EVENT_TOPIC, topic_contract, validated
from ingestgate.plans.validation import NUMBER
from ingestgate.sources.tables import read_table

GOOGLE_TOPIC, APPLE_TOPIC = "google-play-store-transaction", "apple-store-transaction"


def amount(name: str) -> Column:
    """A number, or a text that spells one; anything else adds nothing."""
    text = field(name).cast("string")
    return F.when(text.rlike(NUMBER), text.cast("double")).otherwise(0.0)


def with_members(contract: Contract, *names: str) -> Contract:
    """The contract, reading some undeclared members as text too."""
    new = tuple(Field(n, "AutoString", False, len(contract.fields) + i) for i, n in enumerate(names) if n not in contract.names)
    return replace(contract, fields=contract.fields + new)


def daily_revenue(spark: SparkSession, data_dir: str, topic: str, contract: Contract, counts: Column, app: str, currency: str, value: Column, side: str) -> DataFrame:
    """Number and sum of a topic's valid records for which ``counts`` is true, per app, UTC day of the record and currency.

    A record that a producer sent again has the same key and value, and counts once, on the day it first came.
    """
    columns = {
        "event": F.coalesce(F.sha2(F.concat(F.sha2("key", 256), F.sha2("value", 256)), 256), F.concat_ws(":", "partition", "offset")),
        "app": field(app),
        "currency": F.upper(field(currency)),
        "amount": value,
        "at": F.col("timestamp"),
        "counts": counts,
    }
    rows = validated(spark, data_dir, topic, columns, contract, fields=None).where("is_valid and counts")
    once = rows.groupBy("event", "app", "currency", "amount").agg(F.min("at").alias("at"))
    days = once.groupBy("app", utc_date(F.col("at")).alias("record_date"), "currency")
    return days.agg(F.count("*").alias(f"n_{side}"), F.sum("amount").alias(f"{side}_revenue"))


def store_revenue_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that events report beside sales in the store transactions, per app, day and currency; 0 where a side has none."""
    stores = load_contracts(read_table(spark, data_dir, "store_contract_fields"))
    events = topic_contract(spark, data_dir, EVENT_TOPIC).with_fields(("event_revenue", "event_revenue_currency"))
    google = with_members(stores[table_for_topic(GOOGLE_TOPIC)], "state", "currency")
    apple = with_members(stores[table_for_topic(APPLE_TOPIC)], "environment", "notice", "price", "currency")
    purchase = field("event_name") == "af_purchase"
    sale = (field("environment") == "Production") & field("notice").isin("INITIAL_BUY", "RENEWAL")
    reported = daily_revenue(spark, data_dir, EVENT_TOPIC, events, purchase, "bundle_id", "event_revenue_currency", amount("event_revenue"), "reported")
    play = daily_revenue(spark, data_dir, GOOGLE_TOPIC, google, field("state") == "PURCHASED", "package", "currency", amount("price_micros") / 1_000_000, "sold")
    app_store = daily_revenue(spark, data_dir, APPLE_TOPIC, apple, sale, "bundle_id", "currency", amount("price"), "sold")
    # Both sides are added up before they meet, so no key has more than a row from each source.
    sides = reported.unionByName(play, allowMissingColumns=True).unionByName(app_store, allowMissingColumns=True)
    names = ("n_reported", "reported_revenue", "n_sold", "sold_revenue")
    return sides.groupBy("app", "record_date", "currency").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names])


STORE_REVENUE_CHECK_SQL = """
WITH t AS (SELECT DISTINCT ON (topic, "partition", "offset") *, decode(value) AS text, replace(decode(value), '''', '"') AS requoted
           FROM topic_records WHERE value IS NOT NULL),
r AS (SELECT topic, "partition", "offset", key, value, "timestamp",
             CASE WHEN json_valid(text) THEN text::JSON WHEN json_valid(requoted) THEN requoted::JSON END AS j FROM t),
o AS (SELECT topic, min("timestamp") AS came, any_value(j) AS j FROM r WHERE json_type(j) = 'OBJECT'
      GROUP BY topic, key, value, CASE WHEN key IS NULL THEN "partition" || ':' || "offset" END),
s AS (
  SELECT j->>'bundle_id' AS app, came, upper(j->>'event_revenue_currency') AS currency, 1 AS n_reported, 0 AS n_sold,
         j->>'event_revenue' AS amount, 1 AS unit
  FROM o WHERE topic = 'appsflyer-s2s' AND j->>'event_name' = 'af_purchase' AND j->>'appsflyer_id' IS NOT NULL
    AND j->>'bundle_id' IS NOT NULL AND j->>'app_id' IS NOT NULL AND j->>'event_time' IS NOT NULL
  UNION ALL
  SELECT j->>'package', came, upper(j->>'currency'), 0, 1, j->>'price_micros', 1000000
  FROM o WHERE topic = 'google-play-store-transaction' AND j->>'state' = 'PURCHASED' AND j->>'package' IS NOT NULL
    AND j->>'order_ref' IS NOT NULL AND j->>'product_sku' IS NOT NULL
    AND json_type(j->'price_micros') IN ('BIGINT', 'UBIGINT') AND try_cast(j->>'price_micros' AS INTEGER) IS NOT NULL
  UNION ALL
  SELECT j->>'bundle_id', came, upper(j->>'currency'), 0, 1, j->>'price', 1
  FROM o WHERE topic = 'apple-store-transaction' AND j->>'environment' = 'Production' AND j->>'notice' IN ('INITIAL_BUY', 'RENEWAL')
    AND j->>'bundle_id' IS NOT NULL AND j->>'transaction_ref' IS NOT NULL AND j->>'product_sku' IS NOT NULL)
SELECT app, came::DATE AS record_date, currency,
       sum(n_reported)::BIGINT AS n_reported, coalesce(sum(try_cast(amount AS DOUBLE) / unit) FILTER (WHERE n_reported = 1), 0) AS reported_revenue,
       sum(n_sold)::BIGINT AS n_sold, coalesce(sum(try_cast(amount AS DOUBLE) / unit) FILTER (WHERE n_sold = 1), 0) AS sold_revenue
FROM s GROUP BY ALL
"""
