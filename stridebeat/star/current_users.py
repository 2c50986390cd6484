"""A Type 1 user dimension with one current row per listener, maintained by upserting events."""

from pyspark.sql import DataFrame

from stridebeat.operators.frames import get_input_bytes
from stridebeat.schemas import BIGINT, TEXT, columns
from stridebeat.sinks.keyed import KeyedTableSpec, KeyedTable, estimate_bucket_count
from stridebeat.star.transforms import filter_listener_plays

CURRENT_USERS = KeyedTableSpec(
    "users_current",
    columns(
        userid=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        level=TEXT,
        last_ts=BIGINT,
    ),
    partition_key=("userid",),
    version=("last_ts", "level", "last_name", "first_name", "gender"),
)

# Conservative estimate, used only to choose the bucket count of a new table.
_EVENTS_PER_LISTENER = 10


def merge_current_users(events: DataFrame, database: str) -> KeyedTable:
    """Upsert users from an event batch, keeping each one's latest play regardless of load order."""
    n_buckets = estimate_bucket_count(get_input_bytes(events) // _EVENTS_PER_LISTENER)
    table = KeyedTable(events.sparkSession, database, CURRENT_USERS, n_buckets)
    column_mapping = {
        "firstname": "first_name",
        "lastname": "last_name",
        "ts": "last_ts",
    }
    table.upsert(filter_listener_plays(events).withColumnsRenamed(column_mapping))
    return table
