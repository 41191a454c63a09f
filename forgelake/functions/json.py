"""Strict JSON parsing: input that is not exactly one well-formed value parses to null.

When a value is read as a string, JSON strings are unquoted, JSON null becomes null, and all other values are returned
as JSON text.
"""

import functools
import operator
import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    size,
    transform,
    transform_values,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
_ENVELOPE_MARKER = "envelope_mark"

# Match numbers with a fraction or an exponent. The first pattern may match inside strings; the second skips them.
_ANY_FLOAT_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"
_NEXT_FLOAT_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*+[,}\]])"
)


def parse_json(text: Column, value_type: str) -> Column:
    """Parse a JSON object into a struct or string map. Return null on malformed input or any schema mismatch."""
    # Spark ignores content after the first value. To detect it, wrap the input between two markers in an array and
    # require exactly three elements. The marker is a hash of the input, so the input cannot spoof it.
    marker = xxhash64(text).cast("string")
    envelope_parts = (
        f'{{"v":[{{"{_ENVELOPE_MARKER}":"',
        marker,
        '"},',
        text,
        f',{{"{_ENVELOPE_MARKER}":"',
        marker,
        '"}]}',
    )
    is_struct = value_type.startswith("struct<")
    element_type = (
        f"{value_type.removesuffix('>')}, {_ENVELOPE_MARKER}: string>"
        if is_struct
        else value_type
    )
    envelope = from_json(
        concat(*map(lit, envelope_parts)),
        f"v array<{element_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_envelope(parsed: Column) -> Column:
        first, value, last = (get(parsed["v"], index) for index in range(3))
        is_valid = (
            parsed["broken"].isNull()
            & (size(parsed["v"]) == 3)
            & (first[_ENVELOPE_MARKER] == last[_ENVELOPE_MARKER])
        )
        return when(
            is_valid & (last[_ENVELOPE_MARKER] == marker),
            value.dropFields(_ENVELOPE_MARKER) if is_struct else value,
        )

    # Bind the envelope to a lambda variable so that repeated references do not parse it again.
    return transform(array(envelope), unwrap_envelope)[0]


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map. Return null if the input is not an object."""
    return parse_json(text, "map<string, string>")


def parse_json_map_exact(text: Column) -> Column:
    """Parse like ``parse_json_map``, but preserve numeric literals exactly.

    Spark round-trips floating-point literals through doubles. To avoid this, quote them with markers before parsing
    and strip the markers afterwards.
    """
    start_marker, end_marker = (concat(lit(bracket), md5(text)) for bracket in "<>")
    quoted = regexp_replace(
        text,
        _NEXT_FLOAT_PATTERN,
        concat(lit('$1"'), start_marker, lit("$2"), end_marker, lit('"')),
    )
    marker_pattern = concat(lit('"?'), start_marker, lit("|"), end_marker, lit('"?'))
    restored = transform_values(
        parse_json_map(quoted),
        lambda _, value: regexp_replace(value, marker_pattern, ""),
    )
    return when(text.rlike(_ANY_FLOAT_PATTERN), restored).otherwise(
        parse_json_map(text)
    )


def extract_json_fields(text: Column, *field_names: str) -> Column:
    """Extract top-level JSON fields into a struct of strings in one pass. May return null if none are present."""
    fields = parse_json(
        text, "struct<" + ", ".join(f"`{name}`: string" for name in field_names) + ">"
    )
    return when(_may_have_key(text, *field_names), fields)


def get_json_value(text: Column, path: str, value_type: str = "string") -> Column:
    """Extract the value at a dotted path, or null if it is missing or does not match ``value_type``."""
    keys = path.split(".")
    value = parse_json(
        text,
        "".join(f"struct<`{key}`: " for key in keys) + value_type + ">" * len(keys),
    )
    for key in keys:
        value = value[key]
    return when(_may_have_key(text, keys[-1]), value)


def _may_have_key(text: Column, *keys: str) -> Column:
    """Pre-filter rows to skip parsing. Return false only if none of the keys is present, even in escaped form."""
    key_prefixes = ('"' + re.match(r"\w*", key)[0] for key in keys)
    return functools.reduce(operator.or_, map(text.contains, (*key_prefixes, "\\u")))
