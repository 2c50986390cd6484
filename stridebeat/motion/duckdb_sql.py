"""DuckDB reference SQL for cross-checking the results of the exact sensor queries."""

from stridebeat.lake.duckdb_sql import CUSTOMER_TRUSTED, TRAINER_OWNERS

TRAINER_WORKOUTS = f"""
    WITH readings AS (
        SELECT DISTINCT * FROM step_trainer_landing WHERE sensorreadingtime IS NOT NULL
        AND serialnumber IN (SELECT serialnumber FROM ({CUSTOMER_TRUSTED}))),
    gaps AS (
        SELECT *, sensorreadingtime - lag(sensorreadingtime)
                  OVER (PARTITION BY serialnumber ORDER BY sensorreadingtime) AS gap
        FROM readings),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (gap > 60000)
                  OVER (PARTITION BY serialnumber ORDER BY sensorreadingtime) AS workout_no
        FROM gaps)
    SELECT serialnumber, workout_no, min(sensorreadingtime) AS started_at,
           max(sensorreadingtime) AS ended_at, count(*) AS n_readings,
           min(distancefromobject) FILTER (distancefromobject >= 0) AS min_distance,
           max(distancefromobject) FILTER (distancefromobject >= 0) AS max_distance
    FROM numbered GROUP BY ALL
"""

CUSTOMER_DAILY_MOTION = f"""
    SELECT "user" AS email, epoch_ms("timestamp")::DATE AS reading_date, count(*) AS n_readings,
           count(DISTINCT "timestamp" // 60000) AS active_minutes,
           avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
    FROM (SELECT DISTINCT *, sqrt(x::DOUBLE * x + y::DOUBLE * y + z::DOUBLE * z) AS magnitude
          FROM accelerometer_landing)
    WHERE "timestamp" > 0 AND magnitude IS NOT NULL
      AND "user" IN (SELECT email FROM ({CUSTOMER_TRUSTED}))
    GROUP BY ALL
"""

SENSOR_NEAREST_READING = f"""
    SELECT email, serialnumber, sensorreadingtime, distancefromobject,
           phone.timestamp - sensorreadingtime AS offset_ms, x, y, z
    FROM step_trainer_landing JOIN ({TRAINER_OWNERS}) USING (serialnumber)
    LEFT JOIN accelerometer_landing AS phone ON phone.user = email
        AND phone.timestamp BETWEEN sensorreadingtime - 250 AND sensorreadingtime + 250
    WHERE sensorreadingtime IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY email, serialnumber, sensorreadingtime, distancefromobject
        ORDER BY abs(offset_ms), offset_ms, x NULLS LAST, y NULLS LAST, z NULLS LAST)
"""

SENSOR_PAIRS = f"""
    SELECT email, serialnumber, sensorreadingtime, distancefromobject, x, y, z
    FROM step_trainer_landing JOIN ({TRAINER_OWNERS}) USING (serialnumber)
    JOIN accelerometer_landing AS phone
        ON phone.user = email AND phone.timestamp = sensorreadingtime
"""

# Ground truth for the approximate queries and model predictions.

DISTANCE_EXAMPLES = f"""
    SELECT DISTINCT email, serialnumber, sensorreadingtime, x, y, z, distancefromobject
    FROM ({SENSOR_PAIRS}) WHERE x + y + z IS NOT NULL AND distancefromobject >= 0
"""

SORTED_SENSOR_VALUES = """
    SELECT measure, epoch_ms(ms)::DATE AS reading_date, list(value ORDER BY value) AS sorted_values
    FROM (SELECT "timestamp" AS ms, unnest(['x', 'y', 'z']) AS measure,
                 unnest([x, y, z])::DOUBLE AS value
          FROM accelerometer_landing
          UNION ALL
          SELECT sensorreadingtime, 'distancefromobject', distancefromobject
          FROM step_trainer_landing)
    WHERE ms > 0 AND value IS NOT NULL GROUP BY ALL
"""
