"""Reference SQL (DuckDB dialect) for stream queries.

Ingest-style queries reuse the batch clean views, with the raw views replaced
by payloads decoded from ``stream_records``: a field of the wrong JSON type is
NULL, a number or boolean in a text field keeps its text, and a payload that
is not valid UTF-8 holding one JSON object gives a row of NULLs.
"""

from pyspark.sql import types as T

from feedlens import schemas
from feedlens.plans import sql as _sql

_RAW = {"pin_raw": ("df_pin", schemas.PIN_PAYLOAD), "geo_raw": ("df_geo", schemas.GEO_PAYLOAD),
        "user_raw": ("df_user", schemas.USER_PAYLOAD)}


def _field(name: str, kind) -> str:
    path = f"'$.\"{name}\"'"
    kind_of = f"json_type(text, {path})"
    if isinstance(kind, T.IntegerType):
        value = f"CASE WHEN {kind_of} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(text, {path}) AS INTEGER) END"
    elif isinstance(kind, T.DoubleType):
        value = (f"CASE WHEN {kind_of} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
                 f"THEN TRY_CAST(json_extract(text, {path}) AS DOUBLE) END")
    else:
        value = (f"CASE WHEN {kind_of} = 'VARCHAR' THEN json_extract_string(text, {path}) "
                 f"WHEN {kind_of} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
                 f"THEN CAST(json_extract(text, {path}) AS VARCHAR) END")
    return f"CASE WHEN is_object THEN {value} END AS \"{name}\""


def _decoded(key: str, payload: T.StructType) -> str:
    fields = ",\n       ".join(_field(f.name, f.dataType) for f in payload.fields)
    return (f"SELECT {fields},\n       sequenceNumber, approximateArrivalTimestamp\n"
            "FROM (SELECT *, coalesce(CASE WHEN json_valid(text) THEN json_type(text) = 'OBJECT' END, false)"
            " AS is_object\n"
            "      FROM (SELECT TRY(decode(data)) AS text, sequenceNumber, approximateArrivalTimestamp\n"
            f"            FROM stream_records WHERE partitionKey = '{key}'))")


def stream_views() -> dict[str, str]:
    """The raw views decoded from ``stream_records``, to replace the feed-based ones."""
    return {view: _decoded(key, p) for view, (key, p) in _RAW.items()}


def load(name: str) -> str:
    return _sql.load(name, __package__, stream_views())


def available() -> list[str]:
    return _sql.available(__package__)
