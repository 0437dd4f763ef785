"""Cases at the edges of what jobs accept. All records here are made up for the tests."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions.time import parse_iso_timestamp
from feedlens.streaming.sinks import append_to_table, run_to_end

T0 = dt.datetime(2026, 11, 1)


def _stream(spark, rows):
    folder = tempfile.mkdtemp(prefix="feedlens-stream-")
    spark.createDataFrame(rows, schemas.STREAM_RECORD).write.parquet(f"{folder}/in")
    return spark.readStream.schema(schemas.STREAM_RECORD).parquet(f"{folder}/in"), folder


def test_a_changed_type_is_refused_before_writing(spark):
    stream, folder = _stream(spark, [("1", "df_pin", b"{}", "s", T0)])
    run_to_end(append_to_table(stream.select("shardId"), f"{folder}/out", f"{folder}/ck"))
    files = spark.read.parquet(f"{folder}/out").inputFiles()
    with pytest.raises(ValueError, match="shardId"):
        append_to_table(stream.select(F.length("shardId").alias("shardId")), f"{folder}/out", f"{folder}/ck2")
    assert spark.read.parquet(f"{folder}/out").inputFiles() == files


def test_a_line_break_is_no_part_of_a_timestamp(spark):
    df = spark.createDataFrame([("2021-01-01T10:00:00\n",), ("2021-01-01T10:00:00",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_timestamp(F.col("t"))).collect()] == [True, False]
