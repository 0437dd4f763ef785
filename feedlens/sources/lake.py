"""Lake tables: one Parquet dataset per table under a root folder, and tables that others store in their formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``; a declared schema skips footer-based inference."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(root, name))


#: What an empty cell without quotes reads as on its way to NULL; two characters that no text may hold.
_ABSENT = "\uffff\uffff"
#: What keeps every text as it is: quoted line breaks and quotes, outer blanks, and empty text apart from NULL.
TEXT_OPTIONS = {
    "csv": {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "nullValue": _ABSENT, "emptyValue": "",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    "json": {"ignoreNullFields": "false"},
}


def read_stored(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None,
                options: dict | None = None) -> DataFrame:
    """The table stored at ``path`` in the format ``fmt``: ``parquet``, ``orc``, ``json`` (lines), ``csv`` or any other.

    Formats without types of their own need ``schema`` to give the columns theirs; without
    it they are inferred. ``options`` go before the defaults, which keep texts unchanged.
    """
    reader = spark.read.format(fmt).options(**{**TEXT_OPTIONS.get(fmt, {}), **(options or {})})
    return (reader.schema(schema) if schema is not None else reader).load(path)


def write_stored(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Store a table so that :func:`read_stored` gives back every value."""
    options = dict(TEXT_OPTIONS.get(fmt, {}))
    if fmt == "csv":
        options.update(nullValue="", emptyValue='""')  # an empty cell without quotes is NULL
    df.write.format(fmt).options(**options).mode(mode).save(path)


def read_feed(spark: SparkSession, root: str, entity: str, partitions=None) -> DataFrame:
    """A landed feed (``pin``, ``geo`` or ``user``) with its declared schema.

    All topic partitions are read unless ``partitions`` lists the ones wanted.
    """
    df = read_table(spark, root, f"{entity}_feed", schemas.ENTITIES[entity][0])
    return df if partitions is None else df.where(df["partition"].isin(list(partitions)))


def read_source(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """A relational source table exported to the lake."""
    return read_table(spark, root, f"{entity}_source", schemas.ENTITIES[entity][1])


def read_stream_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stream_records", schemas.STREAM_RECORD)


def save_table(df: DataFrame, path: str, partition_by=None, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return the written table read back.

    Reading back cuts the lineage: later steps and retries start from the
    stored files instead of recomputing the whole plan.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def stream_glob(root: str, name: str) -> str:
    """A path the file stream source can follow for table ``name``, stored as a file or a folder."""
    return f"{root.rstrip('/')}/{name}.parque[t]"
