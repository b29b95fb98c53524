"""Declared schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["date", "open", "high", "low", "close", "volume", "name"]
FEATURE_COLUMNS = ["open", "high", "low", "close", "volume", "sma", "rsi"]
ENRICHED_COLUMNS = BAR_COLUMNS + ["sma", "rsi"]
CURRENT_BAR_COLUMNS = BAR_COLUMNS + ["exchange", "feed_id", "received_at"]

BARS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("name", T.StringType()),
    ]
)

ENRICHED = T.StructType(
    BARS.fields + [T.StructField("sma", T.DoubleType()), T.StructField("rsi", T.DoubleType())]
)

FEED = T.StructType(
    [
        T.StructField("feed_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CURRENT_BARS = T.StructType(
    BARS.fields
    + [
        T.StructField("exchange", T.StringType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PREDICTIONS = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("target", T.DoubleType()),
        T.StructField("linear_regression_pred", T.DoubleType()),
        T.StructField("random_forest_pred", T.DoubleType()),
        T.StructField("is_test", T.BooleanType()),
    ]
)

DROP_FILE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PARSED_BARS = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + BARS.fields
)

QUARANTINE = T.StructType(
    DROP_FILE_LINES.fields + [T.StructField("reason", T.StringType())]
)

STORAGE_PROFILE = T.StructType(
    [
        T.StructField("scale", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("compression", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("size_mb", T.DoubleType()),
        T.StructField("write_sec", T.DoubleType()),
        T.StructField("read_sec", T.DoubleType()),
    ]
)
