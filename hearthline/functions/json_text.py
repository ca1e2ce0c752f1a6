"""Strict JSON validation and value type detection, which ``from_json`` alone does not provide.

Variants would also preserve types, but they reject duplicate keys, and Spark 4.1 decodes their strings with the
JVM's default charset, which corrupts non-ASCII text on a machine without a UTF-8 locale.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearthline.schemas import text_ddl

# String field of a parsed struct that holds the raw input if it was malformed or did not match the schema.
CORRUPT_RECORD_COLUMN = "unread_text"
# Single quotes and trailing text are allowed.
LENIENT_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

_STRICT_JSON_OPTIONS = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_STRING_PATTERN = r"""(?>"[^"\\]*(?:\\.[^"\\]*)*+"|'[^'\\]*(?:\\.[^'\\]*)*+')"""


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def strict_json(text: Column) -> Column:
    """Return compact JSON if the text is exactly one strict JSON value, else null. A bare string returns ``""``.

    Spark stops parsing after the first value, so trailing text would go undetected. The text is therefore
    parsed as the first element of an array whose second and last element must be the text's own checksum.
    """
    checksum = F.xxhash64(text).cast("string")
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_if_valid(pair: Column) -> Column:
        value = F.when(text.rlike(r'\A\s*"'), '""').otherwise(
            F.coalesce(F.get(pair, 0), F.lit("null"))
        )
        return F.when((F.size(pair) == 2) & (F.get(pair, 1) == checksum), value)

    return let(parsed, extract_if_valid)


def is_json_object(text: Column) -> Column:
    """Check whether the text starts with a well-formed JSON object, using lenient parsing."""
    expected_if_valid = F.struct(
        F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN)
    )
    return F.from_json(
        text, text_ddl([CORRUPT_RECORD_COLUMN]), LENIENT_JSON_OPTIONS
    ).eqNullSafe(expected_if_valid)


def json_members(text: Column, keys: Iterable[str]) -> Column:
    """Parse an object into a struct of strings. Duplicate keys use the last value; non-strings become compact JSON."""
    return F.from_json(text, text_ddl(keys), LENIENT_JSON_OPTIONS)


def expand_scientific_notation(value: Column, text: Column) -> Column:
    """Convert ``value``, parsed as a string from the JSON ``text``, to plain notation if it was a number.

    Spark formats decimals of ten million or more like ``1.25E7``. JSON strings of that form are left unchanged.
    """
    is_scientific = value.contains("E") & value.rlike(r"\A-?\d\.\d+E\d+\z")
    is_quoted = F.regexp_like(text, F.format_string(r"""["']\Q%s\E["']""", value))
    expanded = F.regexp_replace(
        value.try_cast("decimal(38, 10)").cast("string"), r"(?<=\d)0+\z", ""
    )
    return F.coalesce(F.when(is_scientific & ~is_quoted, expanded), value)


def json_entries(text: Column) -> Column:
    """Parse an object into (``key``, ``value``) string pairs, preserving order and duplicate keys."""
    return F.map_entries(F.from_json(text, "map<string, string>", LENIENT_JSON_OPTIONS))


def json_elements(text: Column) -> Column:
    """Parse a JSON array's elements as strings, or return null if the text is not an array."""
    return F.from_json(text, "array<string>", LENIENT_JSON_OPTIONS)


def json_at(text: Column, *path: str | int) -> Column:
    """Return the value at a path of keys and indexes as a string. Use ``json_skeleton`` to find its original type."""
    for step in path:
        text = (
            F.get(json_elements(text), step)
            if isinstance(step, int)
            else json_members(text, [step])[step]
        )
    return text


def json_skeleton(text: Column) -> Column:
    """Empty every string value in well-formed JSON, so that types remain identifiable when parsed as strings."""
    prefix_pattern = rf"""\G((?:[^"']++|{_STRING_PATTERN}\s*:)*+)"""
    return F.regexp_replace(text, prefix_pattern + _STRING_PATTERN, '$1""')


def json_type(skeleton_value: Column) -> Column:
    """Return the type of a value from ``json_skeleton``: string, number, boolean, array, object or null."""
    return (
        F.when(skeleton_value.isNull(), "null")
        .when(skeleton_value == "", "string")
        .when(skeleton_value.isin("true", "false"), "boolean")
        .when(skeleton_value.startswith("["), "array")
        .when(skeleton_value.startswith("{"), "object")
        .otherwise("number")
    )


def _strip_brackets(text: Column) -> Column:
    return F.regexp_extract(text, r"(?s)\A.(.*).\z", 1)


def json_member(key: Column, value: Column, skeleton_value: Column) -> Column:
    """Serialise a value parsed as a string to ``"key":value``, restoring its JSON type from ``skeleton_value``."""
    quoted_key, quoted_value = (
        _strip_brackets(F.to_json(F.array(text))) for text in (key, value)
    )
    literal = F.when(skeleton_value == "", quoted_value).otherwise(
        F.coalesce(value, F.lit("null"))
    )
    return F.concat(quoted_key, F.lit(":"), literal)


def append_members(compact_object: Column, members: Column) -> Column:
    """Append an array of ``json_member`` strings to a JSON object. No-op if ``members`` is null."""
    existing_members = F.nullif(_strip_brackets(compact_object), F.lit(""))
    extended = F.concat(
        F.lit("{"), F.concat_ws(",", existing_members, members), F.lit("}")
    )
    return F.when(members.isNull(), compact_object).otherwise(extended)
