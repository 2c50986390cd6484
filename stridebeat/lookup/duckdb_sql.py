"""DuckDB SQL reference implementations used to cross-check the lookup queries."""

from stridebeat.lookup import model
from stridebeat.sinks.keyed import KeyedTableSpec
from stridebeat.sources.duckdb_sql import VALIDATED_CSV_LINES

INTEGER = "-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def parse_number_sql(field: str, pattern: str, data_type: str) -> str:
    """Build SQL that casts a text field to a number, or null unless it fully matches `pattern`."""
    return f"if(regexp_full_match({field}, '{pattern}'), try_cast({field} AS {data_type}), NULL)"


TYPED_PLAYS = f"""
    SELECT file_path, line_no, artist, song AS song_title,
           firstname AS first_name, lastname AS last_name,
           {parse_number_sql("userid", INTEGER, "BIGINT")} AS userid,
           {parse_number_sql("sessionid", INTEGER, "BIGINT")} AS sessionid,
           {parse_number_sql("iteminsession", INTEGER, "INT")} AS iteminsession,
           {parse_number_sql("length", NUMBER_PATTERN, "DOUBLE")}::FLOAT AS length
    FROM ({VALIDATED_CSV_LINES}) WHERE well_formed AND artist <> ''
"""

VALID_BY_SESSION = (
    "sessionid IS NOT NULL AND iteminsession IS NOT NULL AND length IS NOT NULL"
)
VALID_BY_USER = (
    "userid IS NOT NULL AND sessionid IS NOT NULL AND iteminsession IS NOT NULL"
)
VALID_BY_TITLE = "song_title <> '' AND userid IS NOT NULL"


def _latest_by_key_sql(key: str, value_columns: str, predicate: str) -> str:
    return f"""
        SELECT {key}, {value_columns} FROM ({TYPED_PLAYS}) WHERE {predicate}
        QUALIFY 1 = row_number() OVER (PARTITION BY {key} ORDER BY file_path DESC, line_no DESC)
    """


SONGS_BY_SESSION_ID = _latest_by_key_sql(
    "sessionid, iteminsession", "artist, song_title, length", VALID_BY_SESSION
)

SONGS_BY_USER_ID = _latest_by_key_sql(
    "userid, sessionid, iteminsession",
    "artist, song_title, first_name, last_name",
    VALID_BY_USER,
)

SONGS_BY_SONG_TITLE = _latest_by_key_sql(
    "song_title, userid", "first_name, last_name", VALID_BY_TITLE
)

SONG_BY_SESSION_ITEM = f"""
    SELECT artist, song_title, length FROM ({SONGS_BY_SESSION_ID})
    WHERE sessionid = 338 AND iteminsession = 4
"""

SESSION_PLAYLIST = f"""
    SELECT artist, song_title, first_name, last_name FROM ({SONGS_BY_USER_ID})
    WHERE userid = 10 AND sessionid = 182 ORDER BY iteminsession
"""

SONG_LISTENERS = f"""
    SELECT first_name, last_name, song_title FROM ({SONGS_BY_SONG_TITLE})
    WHERE song_title = 'Velmora Tesk Undari' ORDER BY userid
"""

UPSERT_BY_KEY = f"""
    SELECT userid, sessionid, iteminsession, artist, song_title,
           CASE WHEN NOT resent THEN 'kept'
                WHEN bool_and(resent) OVER same_key THEN 'inserted'
                ELSE 'replaced' END AS outcome
    FROM (SELECT *, starts_with(file_path, 'event_data/resent/') AS resent FROM ({TYPED_PLAYS}))
    WHERE {VALID_BY_USER}
    WINDOW same_key AS (PARTITION BY userid, sessionid, iteminsession)
    QUALIFY 1 = row_number() OVER (same_key ORDER BY resent DESC, file_path DESC, line_no DESC)
"""


def _key_report_sql(spec: KeyedTableSpec, predicate: str) -> str:
    key = ", ".join(spec.key)
    partition_key = ", ".join(spec.partition_key)
    return f"""(
        WITH lines AS (SELECT {", ".join(spec.schema.names)} FROM ({TYPED_PLAYS}) WHERE {predicate}),
             keys AS (SELECT {key}, count(*) AS n FROM (SELECT DISTINCT * FROM lines) GROUP BY ALL),
             partitions AS (SELECT count(*) AS n FROM keys GROUP BY {partition_key})
        SELECT '{spec.name}' AS table_name,
               (SELECT count(*) FROM lines) AS n_lines,
               (SELECT count(*) FROM keys) AS n_rows,
               (SELECT count(*) FROM keys WHERE n > 1) AS n_conflicting_keys,
               count(*) AS n_partitions, coalesce(max(n), 0) AS largest_partition
        FROM partitions
    )"""


LOOKUP_KEY_REPORT = f"""
    {_key_report_sql(model.SONGS_BY_SESSION, VALID_BY_SESSION)}
    UNION ALL {_key_report_sql(model.SONGS_BY_USER, VALID_BY_USER)}
    UNION ALL {_key_report_sql(model.SONGS_BY_TITLE, VALID_BY_TITLE)}
"""
