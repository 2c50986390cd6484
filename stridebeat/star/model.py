"""Table specs for the two variants of the seven-table star schema.

`warehouse` is rebuilt in one batch and keeps only plays that match the catalogue. `hourly` is
refreshed on a schedule and keeps every play. They also differ in a few column names.
"""

from pyspark.sql.types import StructType

from stridebeat import schemas
from stridebeat.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, TIMESTAMP, columns
from stridebeat.sinks.tables import TableSpec

# Maximum text column widths in UTF-8 bytes.
MAX_TEXT_BYTES = 256
MAX_TEXT_BYTES_OVERRIDES = {"gender": 1}


def _build_table_spec(
    name: str,
    schema: StructType,
    key: str | None = None,
    required: tuple[str, ...] = (),
) -> TableSpec:
    text_widths = {
        field.name: MAX_TEXT_BYTES_OVERRIDES.get(field.name, MAX_TEXT_BYTES)
        for field in schema
        if field.dataType == TEXT
    }
    return TableSpec(name, schema, key, required, text_widths)


def _build_users_spec(key: str) -> TableSpec:
    attributes = columns(first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT)
    return _build_table_spec(
        "users", schemas.merge_schemas(columns(**{key: TEXT}), attributes), key
    )


def _build_variant_specs(
    staged_song: StructType, songplays: TableSpec, users: TableSpec
):
    specs = [
        _build_table_spec("staging_events", schemas.EVENT),
        _build_table_spec("staging_songs", staged_song),
        songplays,
        users,
        _build_table_spec(
            "songs",
            columns(
                song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE
            ),
            "song_id",
        ),
        _build_table_spec(
            "artists",
            columns(
                artist_id=TEXT,
                name=TEXT,
                location=TEXT,
                latitude=DOUBLE,
                longitude=DOUBLE,
            ),
            "artist_id",
        ),
        _build_table_spec(
            "time",
            columns(
                start_time=TIMESTAMP,
                hour=INT,
                day=INT,
                week=INT,
                month=INT,
                year=INT,
                weekday=INT,
            ),
            "start_time",
        ),
    ]
    return {spec.name: spec for spec in specs}


WAREHOUSE = _build_variant_specs(
    staged_song=schemas.select_fields(schemas.SONG, *sorted(schemas.SONG.names)),
    songplays=_build_table_spec(
        "songplays",
        columns(
            songplay_id=BIGINT,
            start_time=TIMESTAMP,
            user_id=TEXT,
            level=TEXT,
            song_id=TEXT,
            artist_id=TEXT,
            session_id=BIGINT,
            location=TEXT,
            user_agent=TEXT,
        ),
        key="songplay_id",
        required=("start_time", "user_id", "artist_id"),
    ),
    users=_build_users_spec("user_id"),
)

HOURLY = _build_variant_specs(
    staged_song=schemas.SONG,
    songplays=_build_table_spec(
        "songplays",
        columns(
            songplay_id=TEXT,
            start_time=TIMESTAMP,
            userid=TEXT,
            level=TEXT,
            song_id=TEXT,
            artist_id=TEXT,
            sessionid=BIGINT,
            location=TEXT,
            useragent=TEXT,
        ),
        key="songplay_id",
        required=("start_time",),
    ),
    users=_build_users_spec("userid"),
)

VARIANTS = {"warehouse": WAREHOUSE, "hourly": HOURLY}

STAR_TABLES = ("songplays", "users", "songs", "artists", "time")

# Natural key used to skip plays already loaded into the hourly fact table.
PLAY_KEY = ("start_time", "userid", "sessionid")

# Hourly facts partitioned by delivery date, so each day can be reloaded independently.
SONGPLAYS_BY_DAY = TableSpec(
    "songplays_by_day",
    schemas.merge_schemas(HOURLY["songplays"].schema, columns(log_date=DATE)),
    partition_by="log_date",
)
