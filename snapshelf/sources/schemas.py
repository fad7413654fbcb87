"""Declared schemas of the metadata relations.

Metadata schemas are fixed, so every reader declares them instead of
inferring.  Payload schemas are not fixed: they come from the source.
"""

from pyspark.sql import types as T

OBJECT_KEY = ["object_schema", "object_name"]

OBJECT_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("request_ts", T.TimestampType()),
    T.StructField("object_schema", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("prev_schema_name", T.StringType()),
    T.StructField("prev_table_version", T.IntegerType()),
    T.StructField("curr_schema_name", T.StringType()),
    T.StructField("curr_table_version", T.IntegerType()),
    T.StructField("source_fingerprint", T.StringType()),
    T.StructField("target_fingerprint", T.StringType()),
    T.StructField("source_commit_ts", T.TimestampType()),
    T.StructField("target_commit_ts", T.TimestampType()),
    T.StructField("source_bytes", T.LongType()),
    T.StructField("target_bytes", T.LongType()),
    T.StructField("source_row_count", T.LongType()),
    T.StructField("target_row_count", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("create_ts", T.TimestampType()),
    T.StructField("fingerprint_check", T.BooleanType()),
])

RUN_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("create_ts", T.TimestampType()),
    T.StructField("scheduler_session_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])

CATALOG = T.StructType([
    T.StructField("object_type", T.StringType()),
    T.StructField("object_catalog", T.StringType()),
    T.StructField("object_schema", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("last_altered", T.TimestampType()),
])

NOTICES = T.StructType([
    T.StructField("view_name", T.StringType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("delivery_version", T.LongType()),
    T.StructField("ingestion_dt", T.TimestampNTZType()),
    T.StructField("notification_dt", T.TimestampNTZType()),
])

PUBLISHED = T.StructType([
    T.StructField("view_schema", T.StringType()),
    T.StructField("view_name", T.StringType()),
    T.StructField("base_schema", T.StringType()),
    T.StructField("base_table", T.StringType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("created_ts", T.TimestampType()),
])

DUE_PARTITIONS = T.StructType([
    T.StructField("scheduler_session_id", T.LongType()),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("task_count", T.IntegerType()),
    T.StructField("create_ts", T.TimestampType()),
])

FEED = T.StructType([
    T.StructField("object_schema", T.StringType()),
    T.StructField("object_name", T.StringType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("request_ts", T.TimestampType()),
])
