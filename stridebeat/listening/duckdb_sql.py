"""DuckDB reference SQL used to cross-check the results of each exact listening query."""

_PLAYS = "(FROM log_events WHERE page = 'NextSong')"
_LISTENER_EVENTS = "(FROM log_events WHERE ts IS NOT NULL AND userid <> '')"
_WEEK = "date_trunc('week', epoch_ms(ts))::DATE"

TOP_SONGS_WEEKLY = f"""
    SELECT week_start,
           row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, artist, song)::INT
               AS position,
           artist, song, n_plays, n_listeners
    FROM (SELECT {_WEEK} AS week_start, artist, song, count(*) AS n_plays,
                 count(DISTINCT nullif(userid, '')) AS n_listeners
          FROM (SELECT DISTINCT ts, userid, sessionid, artist, song FROM {_PLAYS})
          WHERE ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL)
    QUALIFY position <= 10
"""

PLAYS_BY_TIME_ROLLUP = f"""
    SELECT (3 - grouping(level) - grouping(weekday) - grouping(hour))::INT AS depth,
           level, weekday, hour, count(*) AS n_plays,
           count(DISTINCT nullif(userid, '')) AS n_listeners,
           count(DISTINCT sessionid) AS n_sessions
    FROM (SELECT *, dayofweek(epoch_ms(ts))::INT AS weekday, hour(epoch_ms(ts))::INT AS hour
          FROM {_PLAYS} WHERE ts IS NOT NULL)
    GROUP BY ROLLUP (level, weekday, hour) HAVING count(*) > 0
"""

AUDIENCE_KPIS = f"""
    WITH days AS (
        SELECT DISTINCT userid, epoch_ms(ts)::DATE AS day, level,
               min(epoch_ms(ts)::DATE) OVER (PARTITION BY userid) AS first_day
        FROM {_LISTENER_EVENTS} WHERE page = 'NextSong')
    SELECT activity_date,
           count(DISTINCT userid) FILTER (day = activity_date) AS active_1d,
           count(DISTINCT userid) FILTER (day > activity_date - 7) AS active_7d,
           count(DISTINCT userid) AS active_28d,
           count(DISTINCT userid) FILTER (first_day = activity_date) AS n_new,
           count(DISTINCT userid) FILTER (day = activity_date AND level = 'paid') AS n_paid
    FROM (SELECT DISTINCT day AS activity_date FROM days)
    JOIN days ON day BETWEEN activity_date - 27 AND activity_date
    GROUP BY activity_date
"""

SESSION_SUMMARY = """
    SELECT sessionid, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_events,
           count(*) FILTER (page = 'NextSong') AS n_plays,
           coalesce(sum(length) FILTER (page = 'NextSong'), 0) AS seconds_played,
           count(DISTINCT nullif(userid, '')) AS n_listeners,
           coalesce(max(iteminsession)::BIGINT - min(iteminsession) + 1
                    - count(DISTINCT iteminsession), 0) AS n_missing_items
    FROM (SELECT DISTINCT * EXCLUDE (log_date) FROM log_events)
    WHERE sessionid IS NOT NULL GROUP BY sessionid
"""

USER_LEVEL_HISTORY = f"""
    WITH levels AS (SELECT userid, ts, max(level) AS level FROM {_LISTENER_EVENTS}
                    WHERE level IS NOT NULL GROUP BY ALL),
         changes AS (FROM levels QUALIFY level IS DISTINCT FROM
                     lag(level) OVER (PARTITION BY userid ORDER BY ts))
    SELECT userid, (row_number() OVER history)::INT AS period_no, level, ts AS valid_from,
           lead(ts) OVER history AS valid_to, valid_to IS NULL AS is_current
    FROM changes WINDOW history AS (PARTITION BY userid ORDER BY ts)
"""

WEEKLY_RETENTION = f"""
    WITH weeks AS (SELECT DISTINCT userid, {_WEEK} AS week FROM {_LISTENER_EVENTS}
                   WHERE page = 'NextSong'),
         cohorts AS (SELECT userid, min(week) AS cohort_week FROM weeks GROUP BY userid),
         sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS n_active,
           cohort_size, count(*) / cohort_size AS retention
    FROM weeks JOIN cohorts USING (userid) JOIN sizes USING (cohort_week)
    GROUP BY cohort_week, weeks_since, cohort_size
"""


def _funnel_stage_sql(prev_stage: str, condition: str) -> str:
    return f"""
        SELECT userid, min(visits.ts) AS ts FROM visits JOIN {prev_stage} USING (userid)
        WHERE visits.ts > {prev_stage}.ts AND {condition} GROUP BY userid
    """


UPGRADE_FUNNEL = f"""
    WITH visits AS {_LISTENER_EVENTS},
         free AS (SELECT userid, min(ts) AS ts FROM visits
                  WHERE page = 'NextSong' AND level = 'free' GROUP BY userid),
         viewed AS ({_funnel_stage_sql("free", "page = 'Upgrade'")}),
         submitted AS ({_funnel_stage_sql("viewed", "page = 'Submit Upgrade'")}),
         paid AS ({_funnel_stage_sql("submitted", "page = 'NextSong' AND level = 'paid'")})
    SELECT cohort_week, count(*) AS n_free, count(viewed.ts) AS n_viewed,
           count(submitted.ts) AS n_submitted, count(paid.ts) AS n_paid
    FROM (SELECT userid, {_WEEK} AS cohort_week FROM free)
    LEFT JOIN viewed USING (userid) LEFT JOIN submitted USING (userid) LEFT JOIN paid USING (userid)
    GROUP BY cohort_week
"""

_STEPS_AND_TRANSITIONS = f"""
    steps AS MATERIALIZED (
        FROM (SELECT DISTINCT userid, sessionid, iteminsession, artist, song FROM {_PLAYS})
        WHERE COLUMNS(*) IS NOT NULL),
    transitions AS MATERIALIZED (
        SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY artist, song) AS share
        FROM (SELECT this.artist, this.song, that.artist AS next_artist, that.song AS next_song,
                     count(*) AS n_transitions
              FROM steps AS this JOIN steps AS that USING (userid, sessionid)
              WHERE that.iteminsession = this.iteminsession::BIGINT + 1 GROUP BY ALL))
"""

NEXT_SONG_TRANSITIONS = f"""
    WITH {_STEPS_AND_TRANSITIONS}
    SELECT artist, song,
           row_number() OVER (PARTITION BY artist, song
                              ORDER BY n_transitions DESC, next_artist, next_song)::INT AS position,
           next_artist, next_song, n_transitions, share
    FROM transitions QUALIFY position <= 3
"""


def _pagerank_iteration_sql(iteration: int) -> str:
    prev_ranks = f"rank_{iteration - 1}"
    return f"""
        rank_{iteration} AS MATERIALIZED (
            SELECT artist, song, n, 0.15 / n + 0.85 * (coalesce(flow, 0) + (
                SELECT coalesce(sum(score), 0)
                FROM {prev_ranks} ANTI JOIN transitions USING (artist, song)) / n) AS score
            FROM rank_0 LEFT JOIN (
                SELECT next_artist, next_song, sum(score * share) AS flow
                FROM transitions JOIN {prev_ranks} USING (artist, song) GROUP BY ALL
            ) ON artist = next_artist AND song = next_song)
    """


SONG_FLOW_RANK = f"""
    WITH {_STEPS_AND_TRANSITIONS},
         rank_0 AS MATERIALIZED (SELECT *, count(*) OVER () AS n, 1 / n AS score
                                 FROM (SELECT DISTINCT artist, song FROM steps)),
         {", ".join(_pagerank_iteration_sql(iteration) for iteration in range(1, 11))}
    SELECT artist, song, score FROM rank_10
"""

# Ground truth for the approximate and ML-based queries.

EXACT_ARTIST_LISTENERS = f"""
    SELECT artist, coalesce(month, 'all') AS period, count(*) AS n_plays,
           count(DISTINCT userid) AS n_listeners
    FROM (SELECT *, strftime(log_date, '%Y-%m') AS month FROM {_PLAYS})
    WHERE artist IS NOT NULL AND userid <> '' GROUP BY GROUPING SETS ((artist, month), (artist))
"""

EXACT_SONG_PLAYS = f"""
    SELECT artist, song, count(*) AS n_plays FROM {_PLAYS}
    WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY ALL
"""

DAY_PART_SHARES = f"""
    SELECT userid, count(*) AS n_plays,
           avg((hour < 6)::INT) AS night, avg((hour BETWEEN 6 AND 11)::INT) AS morning,
           avg((hour BETWEEN 12 AND 17)::INT) AS afternoon, avg((hour > 17)::INT) AS evening
    FROM (SELECT DISTINCT userid, ts, hour(epoch_ms(ts)) AS hour FROM {_LISTENER_EVENTS}
          WHERE page = 'NextSong')
    GROUP BY userid
"""

SONGS_HEARD = f"""
    SELECT DISTINCT userid, artist, song FROM {_PLAYS}
    WHERE userid <> '' AND artist IS NOT NULL AND song IS NOT NULL
"""
