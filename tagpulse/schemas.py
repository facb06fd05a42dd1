"""Fixed schemas of the inputs and result tables; nothing is inferred."""

from pyspark.sql import types as T

# A message as the Kafka source returns it.
MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The JSON body of a message.
BODY = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

# The CSV export: three text fields exactly as written.
CSV_POST = T.StructType([
    T.StructField("user", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])
