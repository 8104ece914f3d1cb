"""Explicit schemas of the source rows, topic messages and lookup tables.

Sources are always read with these schemas, never inferred, so a file that drifts
from the expected layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

ORDER_ROWS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("profit", T.DoubleType()),
    T.StructField("state", T.StringType()),
])

# The ten order columns copied into fact_sales (all but row_id).
ORDER_VALUE_COLUMNS = [f.name for f in ORDER_ROWS.fields if f.name != "row_id"]

TWEET_ROWS = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("inbound", T.BooleanType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("response_tweet_id", T.StringType()),
    T.StructField("in_response_to_tweet_id", T.LongType()),
])

# Envelope of one message on a topic, as the offline topic folders and the
# Kafka source (after renaming) deliver it.
TOPIC_MESSAGES = T.StructType([
    T.StructField("msg_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("payload", T.BinaryType()),
])

BRAND_RULES = T.StructType([
    T.StructField("priority", T.IntegerType()),
    T.StructField("brand", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("anywhere", T.ArrayType(T.StringType())),
    T.StructField("words", T.ArrayType(T.StringType())),
    T.StructField("regex", T.StringType()),
])

FIRST_NAMES = T.StructType([
    T.StructField("first_name", T.StringType()),
    T.StructField("gender_class", T.StringType()),
])

POLARITY_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("weight", T.DoubleType()),
])

NAME_ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender_code", T.StringType()),
    T.StructField("frequencies", T.ArrayType(T.IntegerType())),
])

WORD_SENSES = T.StructType([
    T.StructField("sense_id", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("polarity", T.DoubleType()),
    T.StructField("intensity", T.DoubleType()),
])

DASHBOARD_CARDS = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("fact", T.StringType()),
    T.StructField("aggregate", T.StringType()),
    T.StructField("measure", T.StringType()),
    T.StructField("grain", T.StringType()),
    T.StructField("breakout", T.StringType()),
    T.StructField("filter_column", T.StringType()),
    T.StructField("filter_value", T.StringType()),
])

TABLES = {
    "order_rows": ORDER_ROWS,
    "tweet_rows": TWEET_ROWS,
    "order_feed": TOPIC_MESSAGES,
    "tweet_feed": TOPIC_MESSAGES,
    "brand_rules": BRAND_RULES,
    "first_names": FIRST_NAMES,
    "polarity_words": POLARITY_WORDS,
    "name_entries": NAME_ENTRIES,
    "word_senses": WORD_SENSES,
    "dashboard_cards": DASHBOARD_CARDS,
}

# Sales message fields: (JSON key, column name, kind). The keys are those the
# order producer writes; kind decides how a JSON value is accepted.
SALES_MESSAGE_FIELDS = [
    ("Order ID", "order_id", "string"),
    ("Order Date", "order_date", "string"),
    ("Customer Name", "customer_name", "string"),
    ("Category", "category", "string"),
    ("Sub-Category", "sub_category", "string"),
    ("Sales", "sales", "double"),
    ("Quantity", "quantity", "int"),
    ("Discount", "discount", "double"),
    ("Profit", "profit", "double"),
    ("State", "state", "string"),
]

# Tweet message fields: (JSON key, column name, kind).
TWEET_MESSAGE_FIELDS = [
    ("tweet_id", "tweet_id", "string"),
    ("inbound", "inbound", "boolean"),
    ("created_at", "created_at", "string"),
    ("text", "text", "string"),
]

# Topic names of the two feeds.
ORDER_TOPIC = "store_orders"
TWEET_TOPIC = "cs_tweets"
