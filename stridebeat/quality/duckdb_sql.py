"""DuckDB reference queries used to cross-check each data quality report."""

from stridebeat import schemas
from stridebeat.lake import duckdb_sql as lake
from stridebeat.lake.model import (
    CUSTOMER_LANDING,
    PHONE_LANDING,
    TRAINER_LANDING,
    ZoneTable,
)
from stridebeat.quality.queries import EXPECTED_LAKE_ROWS
from stridebeat.sources import duckdb_sql as raw
from stridebeat.star import duckdb_sql as star

CHECK_NOT_EMPTY = f"""
    SELECT *, n_rows > 0 AS passed,
           position IS NOT DISTINCT FROM min(position) FILTER (n_rows = 0) OVER () AS first_failure
    FROM (SELECT 1 AS position, 'staging_events' AS table_name, count(*) AS n_rows FROM log_events
          UNION ALL SELECT 2, 'staging_songs', count(*) FROM song_catalog
          UNION ALL SELECT 3, 'users', count(*) FROM ({star.USERS_LISTENING})
          UNION ALL SELECT 4, 'time', 0
          UNION ALL SELECT 5, 'songs', count(*) FROM ({star.SONGS_DIM}))
"""

CHECK_SQL_EXPECTATIONS = f"""
    SELECT *, observed IS NOT DISTINCT FROM expected AS passed
    FROM (SELECT 'events_without_time' AS case_name, count(*) - count(ts) AS observed,
                 0::BIGINT AS expected FROM log_events
          UNION ALL SELECT 'plays_without_user', count(*), 0 FROM log_events
                    WHERE page = 'NextSong' AND coalesce(userid, '') = ''
          UNION ALL SELECT 'distinct_levels', count(DISTINCT level), 2 FROM log_events
          UNION ALL SELECT 'plays_unmatched', count(*), 0 FROM log_events WHERE page = 'NextSong'
                    AND NOT EXISTS (FROM song_catalog WHERE {star.SAME_SONG})
          UNION ALL SELECT 'songs_without_id', count(*) - count(song_id), 0 FROM song_catalog
          UNION ALL SELECT 'negative_durations', count(*), 0 FROM song_catalog WHERE duration < 0
          UNION ALL SELECT 'max_num_songs', max(num_songs), 1 FROM song_catalog)
"""

LAKE_ROW_COUNTS = f"""
    SELECT 'customer_landing' AS table_name, count(*) AS n_rows FROM customer_landing
    UNION ALL SELECT 'accelerometer_landing', count(*) FROM accelerometer_landing
    UNION ALL SELECT 'step_trainer_landing', count(*) FROM step_trainer_landing
    UNION ALL SELECT 'customer_trusted', count(*) FROM ({lake.CUSTOMER_TRUSTED})
    UNION ALL SELECT 'accelerometer_trusted', count(*) FROM ({lake.ACCELEROMETER_TRUSTED})
    UNION ALL SELECT 'step_trainer_trusted', count(*) FROM ({lake.STEP_TRAINER_TRUSTED})
    UNION ALL SELECT 'customer_curated', count(*) FROM ({lake.CUSTOMER_CURATED})
    UNION ALL SELECT 'machine_learning_curated', count(*) FROM ({lake.MACHINE_LEARNING_CURATED})
"""

CHECK_ROW_COUNTS = f"""
    SELECT table_name, n_rows AS observed, wanted::BIGINT AS expected,
           n_rows - wanted AS difference, n_rows = wanted AS passed
    FROM ({LAKE_ROW_COUNTS})
    JOIN (VALUES {", ".join(map(str, EXPECTED_LAKE_ROWS.items()))}) AS plan (table_name, wanted)
    USING (table_name)
"""


def _constraint_sql(
    table: str, source: str, column: str, rule: str, violation_sql: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
               count(*) AS n_checked, count(*) FILTER ({violation_sql}) AS n_violations,
               n_violations = 0 AS passed
        FROM {source}
    """


def _exceeds_max_bytes_sql(column: str) -> str:
    return f"strlen({column}) > {1 if column == 'gender' else 256}"


_CONSTRAINT_QUERIES = [
    _constraint_sql(
        table, source, field.name, "max_bytes", _exceeds_max_bytes_sql(field.name)
    )
    for table, source, schema in (
        ("staging_events", "log_events", schemas.EVENT),
        ("staging_songs", "song_catalog", schemas.SONG),
    )
    for field in schema
    if field.dataType == schemas.TEXT
] + [
    _constraint_sql("songplays", "candidates", column, "not_null", f"{column} IS NULL")
    for column in ("start_time", "user_id", "artist_id")
]

CHECK_CONSTRAINTS = f"""
    WITH candidates AS ({star.SONGPLAY_CANDIDATES}) {" UNION ALL ".join(_CONSTRAINT_QUERIES)}
"""

CHECK_UNIQUE_KEYS = f"""
    SELECT table_name, key_value, count(*) AS n_rows
    FROM (SELECT 'users' AS table_name, userid AS key_value FROM ({star.USERS_LISTENING})
          UNION ALL SELECT 'songs', song_id FROM ({star.SONGS_DIM})
          UNION ALL SELECT 'artists', artist_id FROM ({star.ARTISTS_DIM})
          UNION ALL SELECT 'songplays', songplay_id FROM ({star.SONGPLAYS_ALL}))
    WHERE key_value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def _dimension_join_sql(table_name: str, dimension_sql: str, join_key: str) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, count(*) AS n_fact_rows,
               count(*) - count({join_key}) AS n_without_key,
               count({join_key}) FILTER (n_matches = 0) AS n_orphaned,
               count(*) FILTER (n_matches > 1) AS n_multiplied,
               coalesce(sum(n_matches), 0)::BIGINT AS n_joined_rows,
               n_orphaned = 0 AND n_multiplied = 0 AS passed
        FROM (SELECT {join_key},
                     (SELECT count(*) FROM ({dimension_sql}) WHERE {join_key} = facts.{join_key}) AS n_matches
              FROM ({star.SONGPLAYS_ALL}) AS facts)
    """


CHECK_DIMENSION_JOINS = f"""
    {_dimension_join_sql("users", star.USERS_LISTENING, "userid")}
    UNION ALL {_dimension_join_sql("songs", star.SONGS_DIM, "song_id")}
    UNION ALL {_dimension_join_sql("artists", star.ARTISTS_DIM, "artist_id")}
    UNION ALL {_dimension_join_sql("time", star.TIME_FROM_SONGPLAYS, "start_time")}
"""


def _schema_drift_sql(table: ZoneTable, validated_sql: str) -> str:
    declared_fields = ", ".join(
        str((field.name, field.dataType.simpleString())) for field in table.schema
    )
    type_checks = " ".join(
        f"""WHEN '{name}' THEN "{name}" IS NOT NULL""" for name in table.schema.names
    )
    return f"""
        SELECT '{table.name}' AS table_name, field_name, declared_type, count(fits) AS n_values,
               count(*) FILTER (NOT fits) AS n_unloadable,
               min(file_path) FILTER (NOT fits) AS first_file,
               CASE WHEN declared_type IS NULL THEN 'undeclared' WHEN n_values = 0 THEN 'unused'
                    WHEN n_unloadable > 0 THEN 'mistyped' ELSE 'ok' END AS status
        FROM (SELECT file_path, lower(key) AS field_name,
                     CASE lower(key) {type_checks} ELSE false END AS fits
              FROM (SELECT *, unnest(json_keys(doc)) AS key FROM ({validated_sql}))
              WHERE json_type(doc, '/' || key) <> 'NULL')
        FULL JOIN (VALUES {declared_fields}) AS declared (field_name, declared_type) USING (field_name)
        GROUP BY field_name, declared_type
    """


LANDING_SCHEMA_DRIFT = f"""
    {_schema_drift_sql(CUSTOMER_LANDING, raw.VALIDATED_CUSTOMER_LINES)}
    UNION ALL {_schema_drift_sql(PHONE_LANDING, raw.VALIDATED_PHONE_LINES)}
    UNION ALL {_schema_drift_sql(TRAINER_LANDING, raw.VALIDATED_TRAINER_LINES)}
"""


def _json_errors_sql(feed: str, validated_sql: str) -> str:
    return f"""
        SELECT '{feed}' AS feed, file_path, line_no, reason, column_name
        FROM ({validated_sql}) WHERE reason IS NOT NULL
    """


LOAD_ERROR_REPORT = f"""
    {_json_errors_sql("log_json_lines", raw.VALIDATED_EVENT_LINES)}
    UNION ALL {_json_errors_sql("song_json_files", raw.VALIDATED_SONG_FILES)}
    UNION ALL {_json_errors_sql("landing_json_lines", raw.VALIDATED_CUSTOMER_LINES)}
    UNION ALL {_json_errors_sql("landing_json_lines", raw.VALIDATED_PHONE_LINES)}
    UNION ALL {_json_errors_sql("landing_json_lines", raw.VALIDATED_TRAINER_LINES)}
    UNION ALL SELECT 'event_csv_lines', file_path, line_no, 'syntax', NULL
              FROM ({raw.VALIDATED_CSV_LINES}) WHERE NOT well_formed
"""

LOG_DELIVERY_REPORT = f"""
    SELECT log_date, count(*) AS n_rows, count(*) FILTER (copy_no = 1) AS n_new,
           count(*) FILTER (copy_no > 1) AS n_repeats, count(*) FILTER (delay >= 1) AS n_late,
           count(*) FILTER (delay >= 8) AS n_over_week, count(*) - count(ts) AS n_no_time
    FROM (SELECT *, log_date - epoch_ms(ts)::DATE AS delay,
                 row_number() OVER (PARTITION BY {", ".join(schemas.EVENT.names)}
                                    ORDER BY log_date) AS copy_no
          FROM log_events)
    GROUP BY log_date
"""
