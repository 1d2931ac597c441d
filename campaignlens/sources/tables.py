"""Declared schemas and readers for the marketing tables.

Tables are read with a declared schema, so a scan never infers types and
Catalyst can prune columns and push filters straight into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType,
                               StructField, StructType, TimestampNTZType,
                               TimestampType)

from campaignlens.config import fresh_output_dir

EVENT_LOG = StructType([
    StructField("event_payload", StringType()),
    StructField("received_at", TimestampType()),
])

USERS = StructType([
    StructField("uuid", LongType()),
    StructField("date_sk", DateType()),
    StructField("country_code", StringType()),
    StructField("campaign_id", LongType()),
])

PURCHASES = StructType([
    StructField("purchase_id", LongType()),
    StructField("uuid", LongType()),
    StructField("date_sk", DateType()),
    StructField("campaign_id", LongType()),
])

PAYMENTS = StructType([
    StructField("payment_id", LongType()),
    StructField("purchase_id", LongType()),
    StructField("date_sk", DateType()),
    StructField("price_eu", DecimalType(18, 2)),
    StructField("is_first_period", StringType()),
])

CAMPAIGN_SPEND = StructType([
    StructField("spend_id", LongType()),
    StructField("campaign_id", LongType()),
    StructField("date_sk", DateType()),
    StructField("spend_eu", DecimalType(18, 2)),
])

REVENUE = StructType([
    StructField("purchase_id", LongType()),
    StructField("price_eu", DecimalType(18, 2)),
    StructField("is_first_period", StringType()),
])

SESSIONS = StructType([
    StructField("uuid", LongType()),
    StructField("session_id", LongType()),
    StructField("session_start", TimestampNTZType()),
    StructField("session_end", TimestampNTZType()),
])

CAMPAIGNS = StructType([
    StructField("campaign_id", LongType()),
    StructField("campaign_name", StringType()),
    StructField("sub_channel", StringType()),
])

COUNTRY = StructType([
    StructField("country_code", StringType()),
    StructField("country_name", StringType()),
    StructField("geo_area", StringType()),
])

SCHEMAS = {
    "event_log": EVENT_LOG,
    "users": USERS,
    "purchases": PURCHASES,
    "revenue": REVENUE,
    "payments": PAYMENTS,
    "campaign_spend": CAMPAIGN_SPEND,
    "sessions": SESSIONS,
    "campaigns": CAMPAIGNS,
    "country": COUNTRY,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir`` (``<base_dir>/<name>.parquet``)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def write_table(rows: DataFrame, target: str) -> DataFrame:
    """Write ``rows`` as the table in the folder ``target`` and return it.

    The table is replaced, so a rerun leaves the same one.
    """
    rows.write.mode("overwrite").parquet(target)
    return rows.sparkSession.read.schema(rows.schema).parquet(target)


def staged(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the cluster's shared folder and read back.

    Also for rows that a job reads several times, so that their sources are
    scanned and parsed once whatever columns each use needs.
    """
    return write_table(rows, fresh_output_dir(rows.sparkSession, name))


class Tables:
    """Lazy accessors for the tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
