"""Streaming sinks: append-only tables and keyed change logs.

Append tables use Spark's file sink, whose metadata log makes every
micro-batch land exactly once across restarts. Keyed results (running counts,
latest record per key) are kept as a change log: each micro-batch writes the
rows whose value changed into its own ``batch=<id>`` folder, overwriting it on
a retry, and the current table is, per key, the row of the highest batch. Now and
then the whole table is written too, and older batches are no longer read.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, once: bool, every: str | None = None):
    """Run until the available input is consumed (``once``), or every ``every`` (e.g. "1 minute")."""
    if once:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every) if every else writer


def check_additive(old: T.StructType, new: T.StructType) -> T.StructType:
    """The merged schema when ``new`` only adds columns to ``old``; otherwise raise.

    Every column becomes nullable, so rows written before a column existed read NULL in it.
    """
    old_types = {f.name: f.dataType for f in old.fields}
    for f in new.fields:
        if f.name in old_types and old_types[f.name] != f.dataType:
            raise ValueError(f"column {f.name!r} would change type from {old_types[f.name].simpleString()} "
                             f"to {f.dataType.simpleString()}; only added columns are allowed")
    merged = [T.StructField(f.name, f.dataType, True) for f in old.fields]
    merged += [T.StructField(f.name, f.dataType, True) for f in new.fields if f.name not in old_types]
    return T.StructType(merged)


def _stored_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType | None:
    """The schema of the table at ``path``; None when nothing is stored there yet."""
    try:
        return spark.read.format(fmt).option("mergeSchema", "true").load(path).schema
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_to_table(stream: DataFrame, path: str, checkpoint: str, name: str | None = None,
                    once: bool = True, fmt: str = "parquet", every: str | None = None,
                    merge_schema: bool = True) -> StreamingQuery:
    """Append a stream to the table at ``path``, with its own lasting checkpoint.

    The checkpoint is never cleared here, so a restart continues after the
    last committed batch: nothing is lost or written twice. ``merge_schema``
    lets table formats that support it (such as Delta) take added columns. A
    stream that would change the type of a stored column is refused before
    anything is written.
    """
    stored = _stored_schema(stream.sparkSession, path, fmt)
    if stored is not None:
        check_additive(stored, stream.schema)
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if merge_schema:
        writer = writer.option("mergeSchema", "true")
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, once, every).start(path)


def append_to_named_table(stream: DataFrame, name: str, checkpoint: str, once: bool = True, fmt: str = "parquet",
                          every: str | None = None) -> StreamingQuery:
    """Append a stream to the catalog table ``name``, which is created when missing.

    As with :func:`append_to_table`, a restart on the same checkpoint neither
    loses nor repeats rows, and a changed column type is refused before writing.
    """
    spark = stream.sparkSession
    if spark.catalog.tableExists(name):
        check_additive(spark.table(name).schema, stream.schema)
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, once, every).toTable(name)


def _log_rows(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The rows of a change log that its current table follows from: the last base and the changes since.

    With ``before``, the state that the log had before that batch.
    """
    log = spark.read.parquet(path)
    found = {(kind, int(batch)) for kind, batch in re.findall(r"kind=(base|change)/batch=(\d+)/", "\n".join(log.inputFiles()))}
    changes = [b for kind, b in found if kind == "change" and (before is None or b < before)]
    # A base is whole once the changes of its own batch, written after it, are there.
    start = max((b for kind, b in found if kind == "base" and b <= max(changes, default=-1)), default=0)
    rows = log.where((F.col("batch") == start) | ((F.col("kind") == "change") & (F.col("batch") > start)))
    return rows if before is None else rows.where(F.col("batch") < before)


def _latest(rows: DataFrame, keys: list[str], order: Column) -> DataFrame:
    """Per key (NULL equal to NULL), the row that comes last in ``order``."""
    values = [c for c in rows.columns if c not in keys and c not in ("kind", "batch")]
    best = F.max_by(F.struct(*values), order).alias("__row")
    return rows.groupBy(*keys).agg(best).select(*keys, "__row.*").select(*[c for c in rows.columns if c in (*keys, *values)])


def _by_batch() -> Column:
    return F.struct("batch", "kind")  # a base comes before the changes of its own batch


def changelog_writer(path: str, keys: list[str] | None = None, order: Column | None = None, every: int = 20):
    """A ``foreachBatch`` function writing each batch's changed rows to ``path/kind=change/batch=<id>``.

    With ``keys``, the table as it stands is written to ``kind=base`` at each ``every``-th batch,
    so a reader never scans more than ``every`` batches. With ``order``, only the
    last row of each key in a batch is written.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if keys and batch_id and batch_id % every == 0:
            rows = _log_rows(batch.sparkSession, path, batch_id)
            _latest(rows, keys, _by_batch() if order is None else order) \
                .write.mode("overwrite").parquet(f"{path}/kind=base/batch={batch_id}")
        changed = batch if order is None else _latest(batch, keys, order)
        changed.write.mode("overwrite").parquet(f"{path}/kind=change/batch={batch_id}")
    return write


def update_changelog(stream: DataFrame, path: str, checkpoint: str, once: bool = True,
                     name: str | None = None, every: str | None = None, keys: list[str] | None = None,
                     order: Column | None = None) -> StreamingQuery:
    """Keep a keyed table as a change log at ``path``.

    The stream is a keyed aggregation, whose changed rows are written after
    each batch, or, with ``order``, plain rows, of which each key's last is the
    table's. Plain rows need no state, however many keys there are.
    """
    writer = stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(changelog_writer(path, keys, order))
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, once, every).start()


def read_changelog(spark: SparkSession, path: str, keys: list[str], order: Column | None = None) -> DataFrame:
    """The current keyed table: per key (NULL equal to NULL), the row of the latest batch, or the last in ``order``."""
    return _latest(_log_rows(spark, path), keys, _by_batch() if order is None else order)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
