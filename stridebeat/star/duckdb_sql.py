"""DuckDB SQL equivalents of the star schema queries, used as a cross-check."""

START_TIME = "make_timestamp((ts - ts % 1000) * 1000)"
SAME_SONG = "song = title AND artist = artist_name AND length = duration"

_CALENDAR = """
    start_time, hour(start_time)::INT AS hour, day(start_time)::INT AS day,
    week(start_time)::INT AS week, month(start_time)::INT AS month,
    year(start_time)::INT AS year, dayofweek(start_time)::INT AS weekday
"""


def _normalize_name_sql(column: str) -> str:
    alphabet = "abcdefghijklmnopqrstuvwxyz"
    return f"translate(trim({column}, ' '), '{alphabet.upper()}', '{alphabet}')"


_NORMALIZED_NAMES_MATCH = f"{_normalize_name_sql('song')} = {_normalize_name_sql('title')} AND {_normalize_name_sql('artist')} = {_normalize_name_sql('artist_name')}"

DELIVERED_FACTS = f"""
    SELECT md5(sessionid::VARCHAR || strftime({START_TIME}, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
           {START_TIME} AS start_time,
           userid, level, song_id, artist_id, sessionid, location, useragent, log_date
    FROM log_events LEFT JOIN song_catalog ON {SAME_SONG}
    WHERE page = 'NextSong' AND ts IS NOT NULL
"""

SONGPLAYS_ALL = f"SELECT * EXCLUDE (log_date) FROM ({DELIVERED_FACTS})"

SONGPLAY_CANDIDATES = f"""
    SELECT DISTINCT {START_TIME} AS start_time, userid AS user_id, level, song_id, artist_id,
           sessionid AS session_id, location, useragent AS user_agent
    FROM log_events JOIN song_catalog ON {SAME_SONG}
    WHERE page = 'NextSong'
"""

# Warehouse fact rows without the identity key, which is assigned in nondeterministic order.
COMPLETE_SONGPLAYS = f"""
    FROM ({SONGPLAY_CANDIDATES})
    WHERE start_time IS NOT NULL AND user_id IS NOT NULL AND artist_id IS NOT NULL
"""

USERS_ACTIVE = """
    SELECT DISTINCT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM log_events WHERE page NOT IN ('Login', 'Home', 'About', 'Help')
"""

USERS_LISTENING = """
    SELECT DISTINCT userid, firstname AS first_name, lastname AS last_name, gender, level
    FROM log_events WHERE page = 'NextSong'
"""

SONGS_DIM = (
    "SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog"
)

ARTISTS_DIM = """
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
"""

TIME_FROM_EVENTS = f"""
    SELECT {_CALENDAR} FROM (SELECT DISTINCT {START_TIME} AS start_time FROM log_events)
"""

TIME_FROM_SONGPLAYS = f"SELECT {_CALENDAR} FROM ({DELIVERED_FACTS})"

_PLAYED_SONGS = """
    SELECT song, artist, length, count(*) AS n_plays
    FROM log_events WHERE page = 'NextSong' GROUP BY ALL
"""

SONG_MATCH_DIAGNOSIS = f"""
    SELECT *, CASE
        WHEN song IS NULL OR artist IS NULL OR length IS NULL THEN 'incomplete'
        WHEN n_matches = 1 THEN 'matched'
        WHEN n_matches > 1 THEN 'multiplied'
        WHEN EXISTS (FROM song_catalog WHERE song = title AND artist = artist_name)
            THEN 'duration_differs'
        WHEN EXISTS (FROM song_catalog WHERE {_NORMALIZED_NAMES_MATCH}) THEN 'spelling_differs'
        ELSE 'unknown' END AS outcome
    FROM (SELECT *, (SELECT count(*) FROM song_catalog WHERE {SAME_SONG}) AS n_matches
          FROM ({_PLAYED_SONGS}))
"""

RECOVER_UNMATCHED_PLAYS = f"""
    SELECT *, (SELECT song_id FROM song_catalog
               WHERE song_id IS NOT NULL AND {_NORMALIZED_NAMES_MATCH} AND abs(duration - length) <= 1
               ORDER BY abs(duration - length), song_id LIMIT 1) AS song_id
    FROM ({_PLAYED_SONGS})
    WHERE song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
      AND NOT EXISTS (FROM song_catalog WHERE {SAME_SONG})
"""

STAR_SQL_ARTIST_REPORT = f"""
    SELECT artist_id,
           (SELECT min(artist_name) FROM song_catalog WHERE artist_id = facts.artist_id) AS name,
           count(*) AS n_plays,
           count(*) FILTER (level = 'paid') AS n_paid_plays,
           count(DISTINCT user_id) FILTER (user_id <> '') AS n_listeners,
           count(DISTINCT song_id) AS n_songs
    FROM ({COMPLETE_SONGPLAYS}) AS facts GROUP BY artist_id
"""

LOAD_FACT_APPEND = f"""
    WITH facts AS ({DELIVERED_FACTS}),
         early AS (FROM facts WHERE log_date < '2024-12-01')
    SELECT start_time, userid, level, song_id, sessionid, location FROM early
    UNION ALL
    SELECT start_time, userid, level, song_id, sessionid, NULL FROM facts
    WHERE log_date >= '2024-12-01' AND NOT EXISTS (
        FROM early WHERE early.start_time = facts.start_time
        AND early.userid IS NOT DISTINCT FROM facts.userid
        AND early.sessionid IS NOT DISTINCT FROM facts.sessionid)
"""

LOAD_DIMENSION_MODES = f"""
    WITH early AS ({USERS_LISTENING} AND log_date < '2024-12-01'),
         late AS ({USERS_LISTENING} AND log_date >= '2024-12-01')
    SELECT 'append' AS mode, * FROM early
    UNION ALL SELECT 'append', * FROM late
    UNION ALL SELECT 'truncate-insert', * FROM late
"""

USERS_CURRENT_MERGE = """
    SELECT userid, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
    FROM log_events WHERE page = 'NextSong' AND ts IS NOT NULL AND userid <> ''
    QUALIFY 1 = row_number() OVER (
        PARTITION BY userid
        ORDER BY ts DESC, level DESC NULLS LAST, lastname DESC NULLS LAST,
                 firstname DESC NULLS LAST, gender DESC NULLS LAST)
"""

SONGPLAYS_RECONCILIATION = f"""
    WITH played AS (SELECT *, {START_TIME} AS start_time FROM log_events WHERE page = 'NextSong'),
    ledger AS (
        SELECT start_time, 'play' AS entry FROM played
        UNION ALL SELECT start_time, 'unmatched' FROM played ANTI JOIN song_catalog ON {SAME_SONG}
        UNION ALL SELECT start_time, 'matched' FROM played SEMI JOIN song_catalog ON {SAME_SONG}
        UNION ALL SELECT start_time, 'pair' FROM played JOIN song_catalog ON {SAME_SONG}
        UNION ALL SELECT start_time, 'hourly' FROM ({SONGPLAYS_ALL})
        UNION ALL SELECT start_time, 'candidate' FROM ({SONGPLAY_CANDIDATES})
        UNION ALL SELECT start_time, 'warehouse' FROM ({COMPLETE_SONGPLAYS}))
    SELECT start_time::DATE AS play_date,
           count(*) FILTER (entry = 'play') AS n_plays,
           count(*) FILTER (entry = 'pair')
               - count(*) FILTER (entry = 'matched') AS n_extra_matches,
           count(*) FILTER (entry = 'hourly') AS n_hourly_rows,
           count(*) FILTER (entry = 'unmatched') AS n_unmatched,
           count(*) FILTER (entry = 'pair') - count(*) FILTER (entry = 'candidate') AS n_repeats,
           count(*) FILTER (entry = 'candidate')
               - count(*) FILTER (entry = 'warehouse') AS n_incomplete,
           count(*) FILTER (entry = 'warehouse') AS n_warehouse_rows
    FROM ledger GROUP BY play_date
"""
