"""DuckDB SQL equivalents of the lake queries, used to cross-check their results."""

from stridebeat.lake.model import OWNER_COLUMNS, TRUSTED_TABLES

CUSTOMER_TRUSTED = "SELECT * FROM customer_landing WHERE sharewithresearchasofdate <> 0"

ACCELEROMETER_TRUSTED = f"""
    SELECT phone.* FROM accelerometer_landing AS phone
    JOIN ({CUSTOMER_TRUSTED}) ON phone.user = email
"""

CUSTOMER_CURATED = f"""
    SELECT DISTINCT * FROM ({CUSTOMER_TRUSTED})
    WHERE email IN (SELECT "user" FROM accelerometer_landing)
"""


def _trainer_readings_sql(customers: str) -> str:
    return f"""
        SELECT serialnumber, sensorreadingtime, distancefromobject, {", ".join(OWNER_COLUMNS)}
        FROM step_trainer_landing JOIN ({customers}) USING (serialnumber)
    """


STEP_TRAINER_TRUSTED = _trainer_readings_sql(CUSTOMER_TRUSTED)

STEP_TRAINER_OF_CURATED_CUSTOMERS = _trainer_readings_sql(CUSTOMER_CURATED)

MACHINE_LEARNING_CURATED = f"""
    SELECT * FROM ({STEP_TRAINER_TRUSTED}) AS trainer
    JOIN ({ACCELEROMETER_TRUSTED}) AS phone ON sensorreadingtime = phone.timestamp
"""

TRAINING_PAIR_AUDIT = f"""
    SELECT epoch_ms(sensorreadingtime)::DATE AS reading_date, count(*) AS n_rows,
           count(*) FILTER ("user" = email) AS n_same_person, n_rows - n_same_person AS n_mixed
    FROM ({MACHINE_LEARNING_CURATED}) GROUP BY reading_date
"""

TRAINER_OWNERS = f"""
    SELECT DISTINCT email, serialnumber FROM ({CUSTOMER_TRUSTED})
    WHERE email IS NOT NULL AND serialnumber IS NOT NULL
"""


def table_metrics_sql(name: str, columns: list[str]) -> str:
    """Build the SQL that evaluates the standard data quality rules for a table."""
    selects = [
        f"""SELECT '{name}' AS table_name, 'column_count' AS metric, '*' AS column_name,
                   count(*) AS observed, count(*) > 0 AS passed
            FROM (SELECT unnest({columns}))""",
        f"SELECT '{name}', 'row_count', '*', count(*), NULL FROM {name}",
        *[
            f"""SELECT '{name}', 'null_count', '{column}', count(*) - count("{column}"), NULL
                FROM {name}"""
            for column in columns
        ],
    ]
    return " UNION ALL ".join(selects)


EVALUATE_RULES = f"""
    WITH customer_trusted AS ({CUSTOMER_TRUSTED}),
         accelerometer_trusted AS ({ACCELEROMETER_TRUSTED}),
         step_trainer_trusted AS ({STEP_TRAINER_TRUSTED})
    {" UNION ALL ".join(table_metrics_sql(table.name, table.schema.names) for table in TRUSTED_TABLES)}
"""

TRAINER_DAILY = f"""
    SELECT serialnumber, epoch_ms(sensorreadingtime)::DATE AS reading_date, n_holders,
           count(*) AS n_readings,
           avg(if(distancefromobject >= 0, distancefromobject, NULL)) AS mean_distance
    FROM step_trainer_landing
    JOIN (SELECT serialnumber, count(DISTINCT email) AS n_holders
          FROM ({CUSTOMER_TRUSTED}) GROUP BY ALL) USING (serialnumber)
    GROUP BY ALL
"""

CLEANSED_CUSTOMERS = r"""
    SELECT email, nullif(customername, '') AS customername, nullif(phone, '') AS phone,
           if(year(born) >= 1900, born::DATE, NULL) AS birthday,
           nullif(serialnumber, '') AS serialnumber, lastupdatedate, research_consent, n_records
    FROM (SELECT *, count(*) OVER (PARTITION BY email) AS n_records,
                 bool_and(coalesce(sharewithresearchasofdate, 0) <> 0)
                     OVER (PARTITION BY email, lastupdatedate) AS research_consent,
                 CASE WHEN regexp_full_match(birthday, '\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}')
                      THEN try_strptime(birthday, ['%Y-%m-%d', '%d/%m/%Y']) END AS born
          FROM (SELECT * REPLACE (translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                            'abcdefghijklmnopqrstuvwxyz') AS email)
                FROM customer_landing)
          WHERE email <> ''
          QUALIFY 1 = row_number() OVER (
              PARTITION BY email
              ORDER BY lastupdatedate DESC, serialnumber DESC, phone DESC, birthday DESC,
                       customername DESC))
"""

_LATEST_REFUSALS = """
    SELECT DISTINCT email, lastupdatedate
    FROM (FROM customer_landing WHERE email IS NOT NULL
          QUALIFY 1 = rank() OVER (PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST))
    WHERE coalesce(sharewithresearchasofdate, 0) = 0
"""

CONSENT_AUDIT = f"""
    SELECT "user", status, count(*) AS n_readings
    FROM (SELECT phone.user, CASE
              WHEN NOT EXISTS (FROM customer_landing WHERE email = phone.user) THEN 'unknown_user'
              WHEN NOT EXISTS ({CUSTOMER_TRUSTED} AND email = phone.user) THEN 'never_consented'
              WHEN EXISTS (FROM ({_LATEST_REFUSALS}) WHERE email = phone.user) THEN 'withdrawn'
              WHEN phone.timestamp IS NULL THEN 'no_time'
              WHEN phone.timestamp < (SELECT min(sharewithresearchasofdate)
                                      FROM ({CUSTOMER_TRUSTED}) WHERE email = phone.user)
                  THEN 'before_consent'
              ELSE 'covered' END AS status
          FROM accelerometer_landing AS phone)
    GROUP BY ALL
"""

CONSENT_WITHDRAWAL_PURGE = f"""
    SELECT email, lastupdatedate AS withdrawn_at,
        (SELECT count(*) FROM ({CUSTOMER_TRUSTED}) WHERE email = gone.email) AS n_customer_rows,
        (SELECT count(*) FROM ({ACCELEROMETER_TRUSTED}) WHERE "user" = gone.email)
            AS n_accelerometer_rows,
        (SELECT count(*) FROM ({STEP_TRAINER_TRUSTED}) WHERE email = gone.email) AS n_trainer_rows
    FROM ({_LATEST_REFUSALS}) AS gone WHERE email IN (SELECT email FROM ({CUSTOMER_TRUSTED}))
"""

FILTER_ROWS_SHARING = """
    SELECT 'research' AS audience, email, serialnumber, lastupdatedate FROM customer_landing
    WHERE sharewithresearchasofdate <> 0
    UNION ALL
    SELECT 'friends', email, serialnumber, lastupdatedate FROM customer_landing
    WHERE sharewithfriendsasofdate <> 0
    UNION ALL
    SELECT 'public_research', email, serialnumber, lastupdatedate FROM customer_landing
    WHERE sharewithresearchasofdate <> 0 AND sharewithpublicasofdate <> 0
"""

DUPLICATE_SERIAL_NUMBERS = """
    SELECT *, n_readings * n_trusted_records AS n_trusted_rows
    FROM (SELECT serialnumber, count(DISTINCT email) AS n_customers, count(*) AS n_records,
                 count(*) FILTER (sharewithresearchasofdate <> 0) AS n_trusted_records,
                 (SELECT count(*) FROM step_trainer_landing
                  WHERE serialnumber = holders.serialnumber) AS n_readings
          FROM customer_landing AS holders WHERE serialnumber IS NOT NULL GROUP BY serialnumber)
    WHERE n_customers > 1
"""

CUSTOMER_IDENTITY_GROUPS = """
    WITH RECURSIVE
        holdings AS (SELECT DISTINCT email, nullif(serialnumber, '') AS serial
                     FROM customer_landing WHERE email <> ''),
        reach(email, other) AS (
            SELECT email, email FROM holdings
            UNION
            SELECT reach.email, there.email FROM reach
            JOIN holdings AS here ON here.email = reach.other
            JOIN holdings AS there ON there.serial = here.serial)
    SELECT reach.email, min(other) AS group_id, count(DISTINCT other) AS n_customers,
           count(DISTINCT serial) AS n_serials
    FROM reach JOIN holdings ON holdings.email = other GROUP BY reach.email
"""

SERIAL_OWNER_RECOVERY = f"""
    SELECT *, count(*) OVER (PARTITION BY serialnumber) AS n_candidates,
           EXISTS (FROM customer_landing
                   WHERE email = shared.email AND serialnumber = shared.serialnumber) AS on_record
    FROM (SELECT serialnumber, phone.user AS email, count(DISTINCT sensorreadingtime) AS n_shared
          FROM step_trainer_landing
          JOIN ({ACCELEROMETER_TRUSTED}) AS phone ON sensorreadingtime = phone.timestamp
          WHERE sensorreadingtime > 0 AND serialnumber IS NOT NULL GROUP BY ALL) AS shared
    QUALIFY 1 = row_number() OVER (PARTITION BY serialnumber ORDER BY n_shared DESC, email)
"""

ZONE_JSON_EXPORT = """
    SELECT *, epoch_ms(sensorreadingtime)::DATE AS reading_date FROM step_trainer_landing
"""

_NO_CONSENT_PREDICATE = "coalesce(sharewithresearchasofdate, 0) = 0"

ACCELEROMETER_CURRENT_CONSENT = f"""
    SELECT phone.* FROM ({ACCELEROMETER_TRUSTED}) AS phone
    ANTI JOIN (FROM customer_landing
               QUALIFY rank() OVER (PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST) = 1
              ) AS latest ON phone.user = latest.email AND {_NO_CONSENT_PREDICATE}
"""

CONSENT_PERIODS = f"""
    SELECT email, row_number() OVER history AS period_no, consents, valid_from,
           lead(valid_from) OVER history AS valid_to
    FROM (SELECT email, lastupdatedate AS valid_from, NOT bool_or({_NO_CONSENT_PREDICATE}) AS consents
          FROM customer_landing WHERE email IS NOT NULL AND lastupdatedate IS NOT NULL
          GROUP BY email, lastupdatedate
          QUALIFY consents IS DISTINCT FROM
              lag(consents) OVER (PARTITION BY email ORDER BY lastupdatedate))
    WINDOW history AS (PARTITION BY email ORDER BY valid_from)
"""
