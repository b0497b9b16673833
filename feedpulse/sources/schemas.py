"""Declared schemas of the event logs and the small registries."""

from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("recipient_id", T.LongType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

EXPERIMENT_SCHEMA = T.StructType([
    T.StructField("exp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
])

DAY_MARK_SCHEMA = T.StructType([
    T.StructField("mark_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("first_day", T.DateType()),
    T.StructField("last_day", T.DateType()),
    T.StructField("label", T.StringType()),
])

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "experiments": EXPERIMENT_SCHEMA,
    "day_marks": DAY_MARK_SCHEMA,
}
