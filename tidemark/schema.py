"""Fixed schemas of the history and control tables."""

from pyspark.sql import types as T

HISTORY_COLUMNS = [
    "_natural_key",
    "_row_hash",
    "_valid_from",
    "_valid_to",
    "_is_current",
    "_synced_at",
    "_reg_date",
    "payload",
]

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("_natural_key", T.StringType(), False),
        T.StructField("_row_hash", T.StringType(), False),
        T.StructField("_valid_from", T.TimestampType(), False),
        T.StructField("_valid_to", T.TimestampType(), True),
        T.StructField("_is_current", T.BooleanType(), False),
        T.StructField("_synced_at", T.TimestampType(), False),
        T.StructField("_reg_date", T.DateType(), True),
        T.StructField("payload", T.StringType(), False),
    ]
)

RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("run_type", T.StringType(), False),
        T.StructField("event", T.StringType(), False),
        T.StructField("occurred_at", T.TimestampType(), False),
        T.StructField("rows_fetched", T.LongType(), True),
        T.StructField("rows_inserted", T.LongType(), True),
        T.StructField("rows_soft_deleted", T.LongType(), True),
        T.StructField("rows_skipped", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)

RUN_EVENT_COLUMNS = [f.name for f in RUN_EVENT_SCHEMA.fields]

ERROR_SCHEMA = T.StructType(
    [
        T.StructField("error_id", T.LongType(), False),
        T.StructField("run_id", T.LongType(), False),
        T.StructField("table_name", T.StringType(), False),
        T.StructField("context", T.StringType(), False),
        T.StructField("content", T.StringType(), True),
        T.StructField("occurred_at", T.TimestampType(), False),
    ]
)

ERROR_COLUMNS = [f.name for f in ERROR_SCHEMA.fields]
