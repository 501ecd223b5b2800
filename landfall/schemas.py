"""Declared schemas of the landed datasets."""

from pyspark.sql import types as T

# The sensor reading carried as JSON in each topic message.
LOCATION = T.StructType([
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
READING = T.StructType([
    T.StructField("device_id", T.IntegerType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("location", LOCATION),
])
# Reading fields with location split into lat and lon.
FLAT_READING_COLUMNS = ["device_id", "temperature", "humidity", "timestamp", "lat", "lon"]

# The envelope a Kafka source gives every message.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The relational brokers table.
BROKERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("joined_at", T.TimestampNTZType()),
])

# Every column of the sales CSV export, read as text.
SALES_TEXT = T.StructType([T.StructField(name, T.StringType()) for name in (
    "date", "product", "category", "quantity", "unit_price", "total_sales", "customer_id", "region")])
