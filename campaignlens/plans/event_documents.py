"""The event table as semi-structured documents, and the typed events read from it.

Each payload is stored whole in a VARIANT column, so a new field of the app can
be queried without parsing the raw log again: every key is kept, and
``variant_get(event_payload, '$.meta.app_name', 'string')`` reads one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.config import fresh_output_dir
from campaignlens.plans.events import EVENTS_SQL
from campaignlens.sources import events as ev
from campaignlens.sources.tables import Tables, staged

DOCUMENTS_SCHEMA = "event_payload variant, received_at timestamp"
# As many places as a double can have after the point.
PLAIN_NUMBER = "0." + "#" * 330


def event_documents(event_log: DataFrame) -> DataFrame:
    """The log's rows with the payload as a VARIANT (null if it cannot be one) and why it was refused.

    ``reason`` is that of :func:`campaignlens.sources.events.payload_problem`,
    ``repeated_key`` for an object that names a key twice, or null.
    """
    payload = F.col("event_payload")
    # As in with_parsed, the explode keeps filters on the document from parsing it again.
    read = (ev.with_parsed(event_log)
            .select("*", F.explode(F.array(F.try_parse_json(payload))).alias("_document")))
    problem = F.coalesce(ev.payload_problem(payload, F.col("_p")),
                         F.when(F.col("_document").isNull(), F.lit("repeated_key")))
    return read.select("event_payload", "_document", "received_at", problem.alias("reason"))


def write_event_documents(event_log: DataFrame, documents_dir: str, refused_dir: str) -> None:
    """Write the document table, and refused rows with their reason beside it.

    Both writes replace their folders, so a rerun leaves the same tables.  The
    parsed rows are stored first, so that the log is parsed once for both.
    """
    refused_payload = F.when(F.col("reason").isNotNull(), F.col("event_payload"))
    rows = staged(event_documents(event_log).withColumn("event_payload", refused_payload), "parsed-events")
    (rows.where("reason is null").select(F.col("_document").alias("event_payload"), "received_at")
     .write.mode("overwrite").parquet(documents_dir))
    (rows.where("reason is not null").select("event_payload", "received_at", "reason")
     .write.mode("overwrite").parquet(refused_dir))


def read_event_documents(spark: SparkSession, documents_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(documents_dir)


def _text(path: str) -> Column:
    return F.try_variant_get("event_payload", path, "string")


def plain_number(path: str) -> Column:
    """Text at ``path``; numbers without exponent or closing zeros, so that equal numbers are one text."""
    kind = F.schema_of_variant(F.try_variant_get("event_payload", path, "variant"))
    return (F.when(kind == "DOUBLE", F.call_function(
        "format_number", F.try_variant_get("event_payload", path, "double"), F.lit(PLAIN_NUMBER)))
            .otherwise(_text(path)))


def typed_documents(documents: DataFrame) -> DataFrame:
    """Distinct typed events of a document table, with the earliest ``received_at`` of each.

    A user id is a whole number or a text of digits; ``meta`` fields count only
    where ``meta`` is an object.
    """
    return (documents.select(
        ev.to_user_id(_text("$.uuid")).alias("uuid"), ev.to_event_time(_text("$.created_at")).alias("created_at"),
        _text("$.name").alias("name"), _text("$.campaign_name").alias("campaign_name"),
        _text("$.campaign_channel").alias("campaign_channel"), _text("$.meta.app_name").alias("app_name"),
        plain_number("$.meta.os_version").alias("os_version"), _text("$.meta.country").alias("country"),
        _text("$.meta.latitude").try_cast("double").alias("latitude"),
        _text("$.meta.longitude").try_cast("double").alias("longitude"),
        F.coalesce(_text("$.type_of_conversion"), _text("$.type_of_registration")).alias("type_of_conversion"),
        "received_at")
        .groupBy(*ev.TYPED_COLUMNS).agg(F.min("received_at").alias("received_at")))


INGEST_EVENT_DOCUMENTS_SQL = EVENTS_SQL + r"""
, plain AS (SELECT * REPLACE (CASE WHEN json_type(p, '$.meta.os_version') = 'DOUBLE'
                                   THEN regexp_replace(os_version, '\.?0+$', '') ELSE os_version END AS os_version)
            FROM ev)
SELECT uuid, created_at, name, campaign_name, campaign_channel, app_name, os_version, country,
       latitude, longitude, type_of_conversion, min(received_at) AS received_at
FROM plain GROUP BY ALL
"""


def ingest_event_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the log into a new document table and return the typed events read from it."""
    target = fresh_output_dir(spark, "event-documents")
    write_event_documents(Tables(spark, base_dir).event_log, f"{target}/documents", f"{target}/refused")
    return typed_documents(read_event_documents(spark, f"{target}/documents"))
