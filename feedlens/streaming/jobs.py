"""Runnable streaming jobs over a lake root holding ``stream_records``.

Each job subscribes to the keyed stream from its earliest record, runs its
query until the available input is consumed (``availableNow``), and returns
the resulting table read back. Tables and checkpoints live in a fresh folder
under the session's shared checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedlens import schemas
from feedlens.operators.ordered import value_periods
from feedlens.plans import serving
from feedlens.plans.jobs import clean_feeds
from feedlens.sources.lake import save_table, stream_glob
from feedlens.sources.stream import read_keyed_stream
from feedlens.sources.versions import TableSet
from feedlens.streaming import stateful
from feedlens.streaming.decode import clean_records
from feedlens.streaming.ingest import (IngestLayout, read_table, start_entity_ingest, start_rejects)
from feedlens.streaming.sinks import (append_to_named_table, append_to_table, read_changelog, run_to_end,
                                      update_changelog)
from feedlens.workspace import allow_repeated_json_keys, run_folder, use_utc

CLEAN_SCHEMAS = {"pin": schemas.CLEAN_PIN, "geo": schemas.CLEAN_GEO, "user": schemas.CLEAN_USER}


def _open(spark: SparkSession, root: str, job: str, start=None):
    use_utc(spark)
    allow_repeated_json_keys(spark)
    folder = run_folder(spark, job)
    return read_keyed_stream(spark, stream_glob(root, "stream_records"), start=start), folder


def _ingest(entity: str, job: str):
    def run(spark: SparkSession, root: str, start=None) -> DataFrame:
        records, folder = _open(spark, root, job, start)
        layout = IngestLayout(f"{folder}/tables", f"{folder}/checkpoints")
        run_to_end(start_entity_ingest(records, entity, layout))
        return read_table(spark, layout.table(entity), CLEAN_SCHEMAS[entity])
    run.__name__ = job
    run.__doc__ = (f"Stream {entity} records into the {entity} table with a lasting checkpoint; "
                   "``start`` skips records that arrived before it.")
    return run


stream_ingest_pins = _ingest("pin", "stream_ingest_pins")
stream_ingest_geo = _ingest("geo", "stream_ingest_geo")
stream_ingest_users = _ingest("user", "stream_ingest_users")


def stream_demux_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine table of stream records with unknown keys or payloads that are not a JSON object."""
    records, folder = _open(spark, root, "stream_demux_rejects")
    layout = IngestLayout(f"{folder}/tables", f"{folder}/checkpoints")
    run_to_end(start_rejects(records, layout))
    return spark.read.parquet(layout.table("rejects"))


def _stored_or_empty(spark: SparkSession, path: str, schema, read) -> DataFrame:
    """What a sink stored, or an empty table of its schema when no micro-batch ran."""
    try:
        return read(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


def _changelog_job(job: str, build, keys):
    def run(spark: SparkSession, root: str) -> DataFrame:
        records, folder = _open(spark, root, job)
        result = build(records)
        run_to_end(update_changelog(result, f"{folder}/log", f"{folder}/checkpoint", keys=keys))
        return _stored_or_empty(spark, f"{folder}/log", result.schema,
                                lambda p: read_changelog(spark, p, keys))
    run.__name__ = job
    run.__doc__ = (build.__doc__ or job).strip().splitlines()[0]
    return run


stream_counts_per_minute = _changelog_job("stream_counts_per_minute", stateful.counts_per_minute,
                                          ["window_start", "partitionKey"])
stream_running_category_counts = _changelog_job("stream_running_category_counts", stateful.running_category_counts,
                                                ["category"])


def latest_records(records: DataFrame, entity: str, folder: str) -> DataFrame:
    """The keyed table of ``entity`` under ``folder``, after all that has arrived since its last run is merged into it.

    Per posting event it holds the clean record with the largest sequence number, ``last_sequence``.
    """
    spark, order = records.sparkSession, stateful.sequence_value("last_sequence")
    keyed = stateful.keyed_records(records, entity)
    run_to_end(update_changelog(keyed, f"{folder}/{entity}", f"{folder}/{entity}_checkpoint", keys=["ind"], order=order))
    return _stored_or_empty(spark, f"{folder}/{entity}", keyed.schema, lambda p: read_changelog(spark, p, ["ind"], order))


def latest_pin_per_ind(spark: SparkSession, root: str) -> DataFrame:
    """Keyed pin table: per posting event, the clean pin record with the largest sequence number."""
    records, folder = _open(spark, root, "latest_pin_per_ind")
    return latest_records(records, "pin", folder)


def latest_user_per_ind(spark: SparkSession, root: str) -> DataFrame:
    """Keyed user table: per posting event, the clean user record with the largest sequence number."""
    records, folder = _open(spark, root, "latest_user_per_ind")
    return latest_records(records, "user", folder)


def current_posting_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Serving table with one up-to-date row for each posting event, from the landed feeds and the stream.

    With ``out``, a lasting folder, a later run reads only what has arrived on the stream since, and
    replaces the table as a whole; without anything new it stays as it is.
    """
    records, fresh = _open(spark, root, "current_posting_events")
    folder = out or fresh
    streamed = {e: latest_records(records, e, f"{folder}/latest") for e in ("pin", "geo", "user")}
    tables = TableSet(spark, f"{folder}/serving")
    tables.write("posting_events", serving.current_events(clean_feeds(spark, root), streamed))
    tables.publish()
    return tables.read("posting_events")


def stream_named_tables(spark: SparkSession, root: str, names: dict[str, str] | None = None,
                        checkpoints: str | None = None) -> DataFrame:
    """Append clean pins, locations and users to three catalog tables; rows per entity and posting event.

    ``names`` maps ``pin``, ``geo`` and ``user`` to table names, by default new ones. Give ``checkpoints``,
    a lasting folder, with names that are to be continued.
    """
    records, fresh = _open(spark, root, "stream_named_tables")
    names = names or {e: f"{e}_records_{fresh.rsplit('/', 1)[-1]}" for e in ("pin", "geo", "user")}
    for _ in range(2):  # the second start finds nothing new, as after any restart
        run_to_end(*[append_to_named_table(clean_records(records, e), name, f"{checkpoints or fresh}/{e}")
                     for e, name in names.items()])
    held = [spark.table(name).groupBy("ind").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(e).alias("entity"), "ind", "rows") for e, name in names.items()]
    return reduce(DataFrame.unionByName, held)


def _append_job(job: str, build):
    def run(spark: SparkSession, root: str) -> DataFrame:
        records, folder = _open(spark, root, job)
        result = build(records)
        run_to_end(append_to_table(result, f"{folder}/table", f"{folder}/checkpoint"))
        return _stored_or_empty(spark, f"{folder}/table", result.schema, spark.read.parquet)
    run.__name__ = job
    run.__doc__ = (build.__doc__ or job).strip().splitlines()[0]
    return run


def stream_dedup_records(spark: SparkSession, root: str) -> DataFrame:
    """Each record sent more than once, kept at its first arrival: emitted ones plus those still in state."""
    records, folder = _open(spark, root, "stream_dedup_records")
    checkpoint = f"{folder}/checkpoint"
    result = stateful.dedup_records(records)
    run_to_end(append_to_table(result, f"{folder}/table", checkpoint))
    emitted = _stored_or_empty(spark, f"{folder}/table", result.schema, spark.read.parquet)
    return emitted.unionByName(stateful.first_arrivals_in_state(spark, checkpoint))


stream_pin_geo_join = _append_job("stream_pin_geo_join", stateful.pin_geo_join)


def stream_poster_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Per poster, sessions of pin records separated by 30 quiet minutes.

    The result is every session the query has seen: those emitted once the
    watermark closed them, plus those still open in its state.
    """
    records, folder = _open(spark, root, "stream_poster_sessions")
    # A poster may hold a large share of all pins: merge its sessions in each task before the shuffle.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    checkpoint = f"{folder}/checkpoint"
    result = stateful.poster_sessions(records)
    run_to_end(append_to_table(result, f"{folder}/table", checkpoint))
    emitted = _stored_or_empty(spark, f"{folder}/table", result.schema, spark.read.parquet)
    return emitted.unionByName(stateful.open_sessions(spark, checkpoint))


def _records(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return spark.read.schema(schemas.STREAM_RECORD).parquet(f"{root.rstrip('/')}/stream_records.parquet")


def stream_duplicate_resends(spark: SparkSession, root: str) -> DataFrame:
    """Each repeated stream record with the first record of its group and the delay.

    The stream appends a short identity of each record to a table. The report is made from that table, so a
    first record that arrives late is still found.
    """
    records, folder = _open(spark, root, "stream_duplicate_resends")
    sent = stateful.identities(records)
    run_to_end(append_to_table(sent, f"{folder}/table", f"{folder}/checkpoint"))
    return stateful.duplicate_resends(_stored_or_empty(spark, f"{folder}/table", sent.schema, spark.read.parquet))


def poster_follower_history(spark: SparkSession, root: str) -> DataFrame:
    """Each poster's follower count as periods of equal counts, from the pins on the stream."""
    order = F.struct(stateful.ARRIVAL, stateful.sequence_value())
    pins = clean_records(_records(spark, root), "pin", keep=["sequenceNumber", stateful.ARRIVAL]) \
        .where("poster_name is not null and follower_count is not null")
    periods = value_periods(pins, "poster_name", order, "follower_count", stateful.ARRIVAL, "sequenceNumber")
    return save_table(periods.select(F.col("first").alias("first_sequence"), "poster_name", "follower_count", "valid_from",
                                     "valid_to", F.col("rows").alias("pins")),
                      f"{run_folder(spark, 'poster_follower_history')}/history")


def stream_out_of_order_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per shard, records that arrived earlier than a record sequenced before them."""
    return stateful.out_of_order_arrivals(_records(spark, root))
