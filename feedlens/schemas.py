"""Declared schemas of the raw and clean records.

Declaring schemas avoids an inference pass over the input and pins the types,
so batch and stream produce identical clean tables.
"""

from pyspark.sql import types as T

S, I, L, D, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Landed topic feeds: JSON lines with whole numbers as BIGINT and times as text.
PIN_FEED = _struct(
    ("index", L), ("unique_id", S), ("title", S), ("description", S), ("poster_name", S),
    ("follower_count", S), ("tag_list", S), ("is_image_or_video", S), ("image_src", S),
    ("downloaded", L), ("save_location", S), ("category", S), ("partition", I),
)
GEO_FEED = _struct(
    ("ind", L), ("timestamp", S), ("latitude", D), ("longitude", D), ("country", S), ("partition", I),
)
USER_FEED = _struct(
    ("ind", L), ("first_name", S), ("last_name", S), ("age", L), ("date_joined", S), ("partition", I),
)

# Relational source tables.
PIN_SOURCE = _struct(
    ("index", L), ("unique_id", S), ("title", S), ("description", S), ("poster_name", S),
    ("follower_count", S), ("tag_list", S), ("is_image_or_video", S), ("image_src", S),
    ("downloaded", I), ("save_location", S), ("category", S),
)
GEO_SOURCE = _struct(("ind", L), ("timestamp", T.TimestampNTZType()), ("latitude", D),
                     ("longitude", D), ("country", S))
USER_SOURCE = _struct(("ind", L), ("first_name", S), ("last_name", S), ("age", I),
                      ("date_joined", T.TimestampNTZType()))

# Keyed record stream as a stream reader returns it.
STREAM_RECORD = _struct(
    ("sequenceNumber", S), ("partitionKey", S), ("data", T.BinaryType()), ("shardId", S),
    ("approximateArrivalTimestamp", TS),
)

# JSON payloads on the keyed stream. Times are read as text and parsed by the
# cleaners with one strict grammar, the same as on the batch path.
PIN_PAYLOAD = _struct(
    ("index", I), ("unique_id", S), ("title", S), ("description", S), ("poster_name", S),
    ("follower_count", S), ("tag_list", S), ("is_image_or_video", S), ("image_src", S),
    ("downloaded", I), ("save_location", S), ("category", S),
)
GEO_PAYLOAD = _struct(("ind", I), ("timestamp", S), ("latitude", D), ("longitude", D), ("country", S))
USER_PAYLOAD = _struct(("ind", I), ("first_name", S), ("last_name", S), ("age", I), ("date_joined", S))

# Clean tables.
CLEAN_PIN = _struct(
    ("ind", I), ("unique_id", S), ("title", S), ("description", S), ("follower_count", I),
    ("poster_name", S), ("tag_list", S), ("is_image_or_video", S), ("image_src", S),
    ("save_location", S), ("category", S),
)
CLEAN_GEO = _struct(("ind", I), ("country", S), ("coordinates", T.ArrayType(D, True)), ("timestamp", TS))
CLEAN_USER = _struct(("ind", I), ("user_name", S), ("age", I), ("date_joined", TS))

CLEAN_PIN_COLUMNS = [f.name for f in CLEAN_PIN.fields]

# Entity name -> (feed schema, source schema, payload schema, key column in raw records).
ENTITIES = {
    "pin": (PIN_FEED, PIN_SOURCE, PIN_PAYLOAD, "index"),
    "geo": (GEO_FEED, GEO_SOURCE, GEO_PAYLOAD, "ind"),
    "user": (USER_FEED, USER_SOURCE, USER_PAYLOAD, "ind"),
}

# Partition keys the producer writes on the keyed stream, per entity.
STREAM_KEYS = {"pin": "df_pin", "geo": "df_geo", "user": "df_user"}
