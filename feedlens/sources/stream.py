"""The keyed record stream: request envelopes, publishing, and reading it as a stream.

Records carry ``partitionKey`` (the entity), ``data`` (UTF-8 JSON bytes of one
source record), a unique increasing ``sequenceNumber``, ``shardId`` and an
arrival time. Published records are appended as Parquet files to a folder
that the file stream source follows; a broker connector can be swapped in
through ``format`` and ``options``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens import schemas
from feedlens.sources.topics import record_struct, to_json_keep_nulls


def stream_envelopes(source: DataFrame, entity: str, stream_name: str = "feed-stream") -> DataFrame:
    """Stream request bodies ``{"StreamName", "Data": R, "PartitionKey"}``, one per source row."""
    key = schemas.ENTITIES[entity][3]
    pkey = schemas.STREAM_KEYS[entity]
    body = F.struct(F.lit(stream_name).alias("StreamName"), record_struct(source).alias("Data"),
                    F.lit(pkey).alias("PartitionKey"))
    return source.select(F.lit(pkey).alias("partition_key"), F.col(key).cast("long").alias("ind"),
                         to_json_keep_nulls(body).alias("body"))


def keyed_records(sources: dict[str, DataFrame]) -> DataFrame:
    """All entities as one keyed record set ``(partitionKey, ind, data)``."""
    out = None
    for entity, df in sources.items():
        key = schemas.ENTITIES[entity][3]
        part = df.select(F.lit(schemas.STREAM_KEYS[entity]).alias("partitionKey"),
                         F.col(key).cast("long").alias("ind"),
                         to_json_keep_nulls(record_struct(df)).cast("binary").alias("data"))
        out = part if out is None else out.unionByName(part)
    return out


def publish(records: DataFrame, stream_path: str, shards: int = 4) -> None:
    """Append records where the stream source reads them, as a stream broker would store them.

    Each record gets its arrival time, a shard chosen by its partition key, and
    a 35-digit sequence number: the arrival time in microseconds followed by a
    number unique within this publish, so later publishes sort after earlier ones.
    """
    arrival = F.current_timestamp()
    stamped = records.select(
        F.concat(F.lpad(F.unix_micros(arrival).cast("string"), 16, "0"),
                 F.lpad(F.monotonically_increasing_id().cast("string"), 19, "0")).alias("sequenceNumber"),
        "partitionKey", "data",
        F.concat(F.lit("shardId-"), F.lpad(F.pmod(F.xxhash64("partitionKey"), F.lit(shards)).cast("string"), 12, "0"))
        .alias("shardId"),
        arrival.alias("approximateArrivalTimestamp"), *[c for c in records.columns if c not in ("partitionKey", "data")])
    stamped.write.mode("append").parquet(stream_path)


def read_keyed_stream(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None,
                      start=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to the keyed stream.

    ``start`` (a timestamp or ISO text) drops records that arrived before it,
    the file-source counterpart of a broker's starting position; by default the
    stream is read from its earliest record.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt in ("parquet", "json", "orc"):
        reader = reader.schema(schemas.STREAM_RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(path)
    if start is not None:
        df = df.where(F.col("approximateArrivalTimestamp") >= F.lit(start).cast("timestamp"))
    return df
