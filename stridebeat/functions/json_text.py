"""SQL expressions that parse a JSON object while preserving the types of its values.

Parsing an object as a map of strings is the fastest way to access arbitrary keys, but it cannot
distinguish `12` from `"12"`. Every string, including keys, is therefore prefixed with a tag
character before parsing: `{"a": "12", "b": 12}` is read as `sa -> s12, sb -> 12`.
"""

from collections.abc import Collection

from pyspark.sql.types import (
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    StringType,
)

from stridebeat.functions.sql_text import identifier, quote_literal

# No JSON number, boolean, object or array starts with this letter.
STRING_TAG = "s"

_STRING_BODY_PATTERN = r'([^"\\]*(?:\\.?[^"\\]*)*+"?)'

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', 'corrupt')"
)


def parse_object_sql(json_expr: str, keys: Collection[str] = ()) -> str:
    """Build SQL that parses `json_expr` into tagged top-level fields.

    The result is null unless the input is exactly one object. It is a map by default, or a faster
    struct if the caller lists all the `keys` it needs. Both are indexed as `result['skey']`.

    The parser stops after the first complete value. To detect trailing content, the input is
    wrapped in a two-element array whose second element is a sentinel with an untagged key.
    """
    element_type = "map<string,string>"
    # Struct field names are case-insensitive, so keys that differ only by case need a map.
    if keys and len({key.lower() for key in keys}) == len(keys):
        fields = "".join(f"{identifier(STRING_TAG + key)}:string," for key in keys)
        element_type = f"struct<{fields}`end`:string>"
    tagged = f"""regexp_replace({json_expr}, r'"{_STRING_BODY_PATTERN}', '"{STRING_TAG}$1')"""
    parsed = (
        f"""from_json(concat('{{"pair":[', {tagged}, ',{{"end":""}}]}}'),"""
        f" {quote_literal(f'pair array<{element_type}>, corrupt string')}, {_STRICT_JSON_OPTIONS})"
    )
    is_valid = "it.corrupt IS NULL AND get(it.pair, 1)['end'] = ''"
    return f"transform(array({parsed}), it -> IF({is_valid}, it.pair[0], NULL))[0]"


def cast_value_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts a tagged value to `data_type`, returning null if it is incompatible."""
    if isinstance(data_type, StringType):
        return (
            f"CASE WHEN startswith({value}, '{STRING_TAG}') THEN substr({value}, 2)"
            f" WHEN {value} RLIKE '^-?[0-9]+$' THEN {value} END"
        )
    if isinstance(data_type, IntegralType | FractionalType):
        return f"try_cast({value} AS {data_type.simpleString()})"
    if isinstance(data_type, BooleanType):
        return f"CASE {value} WHEN 'true' THEN true WHEN 'false' THEN false END"
    raise TypeError(f"JSON columns cannot be of type {data_type.simpleString()}")


def infer_type_sql(value: str) -> str:
    """Build SQL that infers the Spark type of a tagged value, returning null for JSON null."""
    return (
        f"CASE WHEN startswith({value}, '{STRING_TAG}') THEN 'string'"
        f" WHEN startswith({value}, '{{') THEN 'struct'"
        f" WHEN startswith({value}, '[') THEN 'array'"
        f" WHEN {value} IN ('true', 'false') THEN 'boolean'"
        f" WHEN try_cast({value} AS bigint) IS NOT NULL THEN 'bigint'"
        f" WHEN {value} IS NOT NULL THEN 'double' END"
    )


def untag_value_sql(value: str) -> str:
    """Build SQL that strips tags, returning a string's content or any other value's JSON."""
    untagged_json = (
        f"""regexp_replace({value}, r'"{STRING_TAG}{_STRING_BODY_PATTERN}', '"$1')"""
    )
    return (
        f"IF(startswith({value}, '{STRING_TAG}'), substr({value}, 2), {untagged_json})"
    )
