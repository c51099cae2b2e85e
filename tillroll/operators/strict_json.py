"""Strictly parse the top-level members of JSON objects, preserving their JSON types.

On its own, ``from_json`` cannot distinguish ``"12"`` from ``12`` and ignores content after the first
value. Two preprocessing steps address both limitations, so one parse per row is enough:

* A space is inserted after every quote that delimits a string. Outside a string it is insignificant
  whitespace; inside, it marks the value as quoted.
* The text is wrapped in an array, followed by a sentinel object whose key lacks that marker. No input can
  forge the sentinel, and it is the second element only if the input was exactly one value.

Each member's value is returned as a *token*: a marked string, the text of a number, ``true`` or ``false``,
the text of an object or array, or null. The helpers at the end build SQL expressions over tokens.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OBJECT, NULL = "object", "null"

_STRING_MARKER = " "
_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[-+.\deE]*)'


def with_fields(df: DataFrame, json_expr: str, fields: Mapping[str, str]) -> DataFrame:
    """Parse the JSON in the SQL expression ``json_expr`` and add a token column per ``column: name`` in ``fields``.

    Duplicate keys resolve to the last value. Also adds ``has_other_members`` and ``json_kind``, which is OBJECT
    for an object, NULL for the JSON null literal, or null for anything else.
    """
    fields_ddl = ", ".join(
        f"`{_STRING_MARKER}{name}`: string" for name in fields.values()
    )
    tokens_df = _parse_json(
        df, json_expr, f"struct<{fields_ddl}, `end`: string>"
    ).selectExpr(
        "*",
        *(
            f"json_value.`{_STRING_MARKER}{name}` AS {column}"
            for column, name in fields.items()
        ),
    )
    # The extracted keys and string values usually account for every quote in the text, which avoids a second parse.
    string_count = " + ".join(
        f"zeroifnull(1 + INT({is_string(column)}))" for column in fields
    )
    known_keys = ", ".join(f"'{name}'" for name in fields.values())
    has_unknown_keys = (
        f"size(array_except(json_object_keys(json_text), array({known_keys}))) > 0"
    )
    # Select this column after the token columns it references. Otherwise the optimizer infers a
    # constraint for every subset of them.
    has_other_members = f"IF(json_quotes = 2 * ({string_count}), false, {has_unknown_keys}) AS has_other_members"
    return tokens_df.selectExpr(*df.columns, "json_kind", *fields, has_other_members)


def explode_members(df: DataFrame, json_expr: str) -> DataFrame:
    """Explode each JSON object into one row per distinct ``member_name``, keeping its last ``member_token``."""
    objects_df = _parse_json(df, json_expr, "map<string, string>").selectExpr(
        *df.columns,
        f"IF(json_kind = '{OBJECT}', json_value, NULL) AS members",
        "map_keys(json_value) AS names",
    )
    # Using posexplode_outer stops Spark from inferring a filter that would parse the JSON again.
    return (
        objects_df.withColumn(
            "has_repeats", F.expr("size(array_distinct(names)) < size(names)")
        )
        .selectExpr("*", "posexplode_outer(members) AS (place, name, member_token)")
        .filter(
            "IF(has_repeats, array_position(reverse(names), name) = size(names) - place, place >= 0)"
        )
        .selectExpr(
            *df.columns, f"{decode_string_token('name')} AS member_name", "member_token"
        )
    )


def _parse_json(df: DataFrame, json_expr: str, object_type: str) -> DataFrame:
    # Rewrite escaped backslashes and quotes as Unicode escapes so that every remaining quote is a delimiter.
    normalized = "json_text"
    for character in ("\\", '"'):
        normalized = (
            rf"replace({normalized}, r'\{character}', r'\u{ord(character):04x}')"
        )
    wrapped = """concat('{"items":[', marked, ',{"end":0}]}')"""
    return (
        df.selectExpr("*", f"{json_expr} AS json_text")
        .selectExpr(
            "*", rf"IF(contains(json_text, r'\'), {normalized}, json_text) AS plain"
        )
        .selectExpr("*", f"""replace(plain, '"', '"{_STRING_MARKER}') AS marked""")
        .selectExpr(
            *df.columns,
            "json_text",
            "octet_length(marked) - octet_length(plain) AS json_quotes",
            f"from_json({wrapped}, 'items array<{object_type}>, fault string', {_OPTIONS}) AS parsed",
        )
        .selectExpr(
            "*",
            "get(parsed.items, 0) AS json_value",
            f"""CASE WHEN parsed.fault IS NULL AND get(parsed.items, 1)['end'] IS NOT NULL
                     THEN IF(get(parsed.items, 0) IS NULL, '{NULL}', '{OBJECT}') END AS json_kind""",
        )
    )


def is_string(token: str) -> str:
    return f"startswith({token}, '{_STRING_MARKER}')"


def is_number(token: str) -> str:
    """Match number tokens with a range check. Only they start with a minus or a digit, which sort together."""
    return f"({token} >= '-' AND {token} < ':')"


def is_infinite(token: str) -> str:
    """Match numbers that overflow a double, whose token is "Infinity" or "-Infinity" including the quotes."""
    return f"""startswith({token}, '"')"""


def is_container(token: str) -> str:
    return f"(startswith({token}, '{{') OR startswith({token}, '['))"


def decode_string_token(token: str) -> str:
    """Strip the marker from a string token. Slicing bytes avoids the cost of counting characters."""
    return (
        f"CAST(substring(CAST({token} AS BINARY), {len(_STRING_MARKER) + 1}) AS STRING)"
    )


def encode_string_token(text: str) -> str:
    """Encode the SQL expression ``text`` as a string token by prepending the marker."""
    return f"concat('{_STRING_MARKER}', {text})"


def extract_number_literal(json_expr: str, field_name: str) -> str:
    """Extract the number in ``field_name`` exactly as written. A token would normalize 1.50 to 1.5."""
    quoted = f"""regexp_replace({json_expr}, r'{_STRING_OR_NUMBER}', '"$1$2"')"""
    return f"from_json({quoted}, '`{field_name}` string').`{field_name}`"


def json_type(token: str) -> str:
    """Return a token's JSON type name. Numbers are 'integer' without a decimal point or exponent, else 'decimal'."""
    return f"""CASE WHEN {token} IS NULL THEN 'null'
                    WHEN {is_string(token)} THEN 'string'
                    WHEN startswith({token}, '{{') THEN 'object'
                    WHEN startswith({token}, '[') THEN 'array'
                    WHEN {token} IN ('true', 'false') THEN 'boolean'
                    WHEN {is_number(token)} AND NOT contains({token}, '.') THEN 'integer'
                    ELSE 'decimal' END"""
