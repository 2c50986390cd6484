"""DuckDB SQL equivalents of the raw record validation rules, used as a cross-check."""

from collections.abc import Mapping

from pyspark.sql.types import StructType

from stridebeat import schemas

# JSON value types accepted by each column type.
_COMPATIBLE_JSON_TYPES = {
    "string": "('VARCHAR', 'BIGINT', 'UBIGINT')",
    "int": "('BIGINT', 'UBIGINT')",
    "bigint": "('BIGINT', 'UBIGINT')",
    "float": "('BIGINT', 'UBIGINT', 'DOUBLE')",
    "double": "('BIGINT', 'UBIGINT', 'DOUBLE')",
}


def build_json_validation_sql(
    relation: str, schema: StructType, source_names: Mapping[str, str] | None = None
) -> str:
    """Build a query that parses non-blank lines into typed columns, `reason` and `column_name`."""
    value_exprs, mismatch_cases = [], []
    for field in schema:
        name = field.name
        data_type = field.dataType.simpleString()
        if source_names is None:
            path = (
                f"'/' || list_filter(json_keys(doc), lambda k: lower(k) = '{name}')[1]"
            )
        else:
            path = f"'/{source_names.get(name, name)}'"
        value_exprs.append(f"""json_type(doc, {path}) AS {name}_type,
            CASE WHEN {name}_type IN {_COMPATIBLE_JSON_TYPES[data_type]}
                 THEN try_cast(json_extract_string(doc, {path}) AS {data_type}) END AS "{name}"
            """)
        mismatch_cases.append(
            f"""WHEN {name}_type <> 'NULL' AND "{name}" IS NULL THEN '{name}'"""
        )
    return rf"""
        SELECT *, CASE {" ".join(mismatch_cases)} END AS column_name,
               CASE WHEN doc IS NULL THEN 'syntax'
                    WHEN column_name IS NOT NULL THEN 'type' END AS reason
        FROM (SELECT file_path, line_no, doc, {", ".join(value_exprs)}
              FROM (SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{{')
                                   THEN line END AS doc
                    FROM {relation} WHERE regexp_matches(line, '\S')))
    """


def _landing_lines_sql(folder: str) -> str:
    return (
        f"(FROM landing_json_lines WHERE starts_with(file_path, '{folder}/landing/'))"
    )


VALIDATED_EVENT_LINES = build_json_validation_sql(
    "log_json_lines", schemas.EVENT, schemas.EVENT_SOURCE_FIELD_NAMES
)
VALIDATED_SONG_FILES = build_json_validation_sql(
    "(SELECT file_path, 1::BIGINT AS line_no, body AS line FROM song_json_files)",
    schemas.SONG,
)
VALIDATED_CUSTOMER_LINES = build_json_validation_sql(
    _landing_lines_sql("customer"), schemas.CUSTOMER
)
VALIDATED_PHONE_LINES = build_json_validation_sql(
    _landing_lines_sql("accelerometer"), schemas.PHONE_READING
)
VALIDATED_TRAINER_LINES = build_json_validation_sql(
    _landing_lines_sql("step_trainer"), schemas.TRAINER_READING
)

_CSV_FIELDS = ", ".join(
    f'fields[{position}] AS "{name}"'
    for position, name in enumerate(schemas.CSV_EVENT.names, start=1)
)

VALIDATED_CSV_LINES = rf"""
    SELECT file_path, line_no, well_formed, {_CSV_FIELDS}
    FROM (SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),){{17}}') AS well_formed,
                 list_transform(
                     regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                     lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
                 ) AS fields
          FROM event_csv_lines WHERE line_no > 1 AND regexp_matches(line, '\S'))
"""
