"""Parse raw event payloads (one JSON object per row) into typed columns.

A payload is parsed once, with a declared schema that Catalyst prunes to the
fields a job uses.  Spark's JSON reader alone is too lenient and writes numbers
anew, so the payload is wrapped first: the reader only accepts the wrapping if
the payload is one whole JSON value, and numbers become texts with the digits
that were sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, MapType, StringType, StructField,
                               StructType)

META_SCHEMA = StructType([
    StructField("app_name", StringType()),
    StructField("os_version", StringType()),
    StructField("country", StringType()),
    StructField("latitude", StringType()),
    StructField("longitude", StringType()),
])

META_MAP = MapType(StringType(), StringType())

# JSON numbers outside of texts: everything before one is skipped in whole texts
# and other characters, and what follows must end a value.
BEFORE_NUMBER = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
NUMBER = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])"
# Tells numbers read as texts from texts: the character U+0001, in a replacement's and in JSON's escapes.
NUMBER_MARK = r"\\u0001"

# Event time text: 'YYYY-MM-DD HH:MM:SS' with an optional fraction.
CREATED_AT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# A user id is a JSON number or a text of digits.
UUID_PATTERN = r"^-?[0-9]+$"

CONVERSION_TYPES = ("registrations", "purchases")

TYPED_COLUMNS = ["uuid", "created_at", "name", "campaign_name", "campaign_channel",
                 "app_name", "os_version", "country", "latitude", "longitude",
                 "type_of_conversion"]


def payload_schema(meta: DataType) -> StructType:
    texts = ["name", "created_at", "uuid", "campaign_name", "campaign_channel",
             "type_of_conversion", "type_of_registration"]
    return StructType([*(StructField(t, StringType()) for t in texts), StructField("meta", meta)])


def read_json(payload: Column, schema: DataType, mark: str = "") -> Column:
    """``payload`` read with ``schema``, as the struct that :func:`is_json` and :func:`json_value` take.

    Numbers are read as texts of their digits, after ``mark``.  A field of
    another kind than declared is null and leaves the others alone.
    """
    numbers_as_texts = F.regexp_replace(payload, BEFORE_NUMBER + NUMBER, rf'$1"{mark}$2"')
    wrapped = F.concat(F.lit('{"value":['), numbers_as_texts, F.lit('],"end":true}'))
    return F.from_json(wrapped, StructType([StructField("value", ArrayType(schema)), StructField("end", BooleanType())]),
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


def is_json(read: Column) -> Column:
    """Whether the payload was one whole JSON value."""
    return F.coalesce(read["end"] & (F.size(read["value"]) == 1), F.lit(False))


def json_value(read: Column) -> Column:
    """The payload's value; null if it is of another kind than declared or no JSON."""
    return F.when(is_json(read), read["value"][0])


def to_user_id(text: Column) -> Column:
    return F.when(text.rlike(UUID_PATTERN), text.try_cast("bigint"))


def to_event_time(text: Column) -> Column:
    return F.when(text.rlike(CREATED_AT_PATTERN), text.try_cast("timestamp_ntz"))


def conversion_type(parsed: Column) -> Column:
    """``type_of_conversion``, or the legacy ``type_of_registration`` key."""
    return F.coalesce(parsed["type_of_conversion"], parsed["type_of_registration"])


def spread(event_log: DataFrame) -> DataFrame:
    """Spread an input read in fewer partitions than the session has cores.

    JSON parsing is the costly step; a table stored as a handful of large
    row groups would otherwise be parsed by a handful of tasks.  Inputs that
    already arrive in many partitions (any large table) and streams are left
    as they are.
    """
    if event_log.isStreaming:
        return event_log
    cores = event_log.sparkSession.sparkContext.defaultParallelism
    if event_log.rdd.getNumPartitions() < cores:
        return event_log.repartition(cores)
    return event_log


def with_parsed(event_log: DataFrame, meta: DataType = META_SCHEMA, mark: str = "") -> DataFrame:
    """Add the payload's fields as the struct ``_p``, null if it is no JSON object.

    The struct is produced by a one-element ``explode``: a filter on it
    cannot be pushed below the generator, so Catalyst never copies the
    parse into the filter and each payload is tokenised exactly once.
    """
    read = read_json(F.col("event_payload"), payload_schema(meta), mark)
    return (spread(event_log).select(*event_log.columns, F.explode(F.array(read)).alias("_read"))
            .select(*event_log.columns, json_value(F.col("_read")).alias("_p")))


def typed_events(event_log: DataFrame, keep_received_at: bool = True) -> DataFrame:
    """Usable events of ``event_log`` with every field typed.

    Rows whose payload is not a JSON object are dropped (see
    :func:`payload_problem` for the quarantine).  Text fields are kept exactly
    as sent; a missing key and a JSON null both give null.
    """
    p = F.col("_p")
    meta = p["meta"]
    return with_parsed(event_log).where(p.isNotNull()).select(
        to_user_id(p["uuid"]).alias("uuid"), to_event_time(p["created_at"]).alias("created_at"),
        p["name"].alias("name"), p["campaign_name"].alias("campaign_name"),
        p["campaign_channel"].alias("campaign_channel"), meta["app_name"].alias("app_name"),
        meta["os_version"].alias("os_version"), meta["country"].alias("country"),
        meta["latitude"].try_cast("double").alias("latitude"),
        meta["longitude"].try_cast("double").alias("longitude"),
        conversion_type(p).alias("type_of_conversion"), *(["received_at"] if keep_received_at else []))


def meta_entries(event_log: DataFrame) -> DataFrame:
    """One row per key of each usable event's ``meta`` object, its value as JSON text or plain text.

    Numbers inside objects and arrays keep their digits too: they are marked
    before the parse, which tells them from texts afterwards.
    """
    def text(column) -> Column:
        return F.ltrim(column, F.lit("\x01"))

    p = F.col("_p")
    value = F.regexp_replace(text("_value"), f'"{NUMBER_MARK}([^"]*)"', "$1")
    return (with_parsed(event_log, META_MAP, NUMBER_MARK).where(p.isNotNull())
            .select("_p", F.explode(p["meta"]).alias("key", "_value"))
            .select(text(p["name"]).alias("name"), to_user_id(text(p["uuid"])).alias("uuid"),
                    to_event_time(p["created_at"]).alias("created_at"),
                    text(p["campaign_name"]).alias("campaign_name"), "key", value.alias("value")))


def payload_problem(payload: Column, parsed: Column) -> Column:
    """Why a payload cannot be used: null, empty, malformed, not_object."""
    return (F.when(payload.isNull(), F.lit("null"))
            .when(payload.rlike(r"^\s*$"), F.lit("empty"))
            .when(parsed.isNotNull(), F.lit(None).cast("string"))
            .when(is_json(read_json(payload, StringType())), F.lit("not_object"))
            .otherwise(F.lit("malformed")))
