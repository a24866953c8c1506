"""Declared schemas of the inputs and of the stored tables.

Inputs are read with these schemas instead of inferring them, so a changed
landing format fails at the read rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# One landed event record: the collector's text fields plus landing metadata.
LANDED_EVENTS = T.StructType(
    [
        T.StructField("event_time", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("transaction_category", T.StringType()),
        T.StructField("miles_amount", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)

MEMBER_PROFILES = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("signup_time", T.TimestampType()),
        T.StructField("sex", T.StringType()),
        T.StructField("age_group", T.IntegerType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("signup_platform", T.StringType()),
        T.StructField("acquisition_source", T.StringType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

LANDING_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("collector", T.StringType()),
        T.StructField("batch_dt", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("declared_rows", T.LongType()),
    ]
)

# The typed raw event table, before the 'null' labelling of the fact.
RAW_EVENTS = T.StructType(
    [
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("transaction_category", T.StringType()),
        T.StructField("miles_amount", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("etl_at_utc", T.TimestampType()),
        T.StructField("dt", T.StringType()),
    ]
)

# The cleaned event fact.
FACT_EVENTS = T.StructType(
    [
        T.StructField("event_date_utc", T.DateType()),
        T.StructField("event_time_utc", T.TimestampNTZType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("transaction_category", T.StringType()),
        T.StructField("miles_amount", T.DoubleType()),
        T.StructField("platform", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("dt", T.StringType()),
    ]
)


def require_columns(df: DataFrame, names: list[str] | tuple[str, ...], what: str) -> None:
    """Fail early, with the missing names, when ``df`` lacks required columns."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks required columns: {', '.join(missing)}")
