"""Fixed schemas at every boundary: raw inputs and published outputs."""

from pyspark.sql import types as T

READINGS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("read_date", T.DateType()),
    T.StructField("read_time", T.StringType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("kvarh", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REGISTRY = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("zone", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("meter", T.StringType()),
])

PRICES = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("hour_ending", T.IntegerType()),
    T.StructField("market", T.StringType()),
    T.StructField("price", T.DoubleType()),
])

PRICE_FEED = T.StructType([*PRICES.fields, T.StructField("published_at", T.TimestampNTZType())])

SNAPSHOTS = T.StructType([REGISTRY.fields[0], T.StructField("valid_from", T.DateType()), *REGISTRY.fields[1:]])

JOURNAL = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("archived_at", T.TimestampNTZType()),
    T.StructField("archived_by", T.StringType()),
    T.StructField("bid_date", T.DateType()),
    T.StructField("zone", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("baseline_mwh", T.FloatType()),
    T.StructField("bid_mwh", T.FloatType()),
])

HISTORY = T.StructType([
    T.StructField("bid_date", T.DateType()),
    T.StructField("zone", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("baseline_mwh", T.FloatType()),
    T.StructField("bid_mwh", T.FloatType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY.fields]

CLEAN_READINGS = T.StructType([
    T.StructField("client_id", T.LongType()),
    T.StructField("read_date", T.DateType()),
    T.StructField("read_time", T.StringType()),
    T.StructField("read_ts", T.TimestampNTZType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("kwh", T.DoubleType()),
    T.StructField("kvarh", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CLEAN_READING_COLUMNS = [f.name for f in CLEAN_READINGS.fields]

BIDS = T.StructType([
    T.StructField("zone", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("baseline_mwh", T.DoubleType()),
    T.StructField("bid_date", T.DateType()),
    T.StructField("bid_mwh", T.DoubleType()),
])

BID_COLUMNS = [f.name for f in BIDS.fields]

BID_STEP = T.StructType([
    T.StructField("demandaFijaMw", T.DoubleType()),
    T.StructField("hora", T.IntegerType()),
    T.StructField("idSubInt", T.IntegerType()),
    T.StructField("oiMw01", T.IntegerType()),
    T.StructField("oiPrecio01", T.IntegerType()),
    T.StructField("oiMw02", T.IntegerType()),
    T.StructField("oiPrecio02", T.IntegerType()),
    T.StructField("oiMw03", T.IntegerType()),
    T.StructField("oiPrecio03", T.IntegerType()),
])

OUTBOX = T.StructType([
    T.StructField("bid_date", T.DateType()),
    T.StructField("zone", T.StringType()),
    T.StructField("element", T.StringType()),
    T.StructField("n_steps", T.LongType()),
    T.StructField("steps", T.ArrayType(BID_STEP)),
    T.StructField("bid_json", T.StringType()),
    T.StructField("request_xml", T.StringType()),
])

REPORT = T.StructType([
    T.StructField("bid_date", T.DateType()),
    T.StructField("zone", T.StringType()),
    T.StructField("baseline_mwh", T.DoubleType()),
    T.StructField("bid_mwh", T.DoubleType()),
    T.StructField("total_mwh", T.DoubleType()),
])
