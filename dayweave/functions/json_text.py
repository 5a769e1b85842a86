"""Strict parsing of JSON text of any size and depth.

Spark's parser limits the length of numbers, strings and keys, and the nesting depth. Options lift all
but two limits: key length, and the depth of a value that is read as a string. The few documents that
hit those are truncated first, only where no schema field can be affected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    btrim,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    least,
    left,
    lit,
    map_from_arrays,
    map_values,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ["maxNumLen", "maxStringLen", "maxNestingDepth"], str(2**31 - 1)
)
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **UNLIMITED_PARSER_OPTIONS,
}

_MAX_KEY_LENGTH = 50_000
_MAX_NESTING_DEPTH = 900

# Match the rest of a string after its opening quote, and one character of a well-formed string.
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"'
_STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
# Match a non-BMP character (two UTF-16 code units), as a literal and as an escaped surrogate pair.
_NON_BMP_CHAR_PATTERN = r"[\x{10000}-\x{10ffff}]"
_ESCAPED_SURROGATE_PAIR_PATTERN = r"\\u[dD][89abAB]\p{XDigit}{2}\\u\p{XDigit}{4}"

_TYPE_BY_FIRST_CHAR = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse(text: Column, schema: str, **options: str) -> Column:
    """Parse JSON with an explicit schema. Missing and mistyped fields become null; unknown fields are ignored."""
    return from_json(truncate_long_keys(text), schema, _STRICT_PARSER_OPTIONS | options)


def try_parse_as_type(text: Column, data_type: str) -> Column:
    """Parse already validated JSON as ``data_type``, returning null on any type mismatch."""
    wrapped = concat(lit('{"value":'), text, lit("}"))
    parsed = parse(
        wrapped, f"value {data_type}, misfit string", columnNameOfCorruptRecord="misfit"
    )
    return get(F.filter(F.array(parsed), lambda record: record["misfit"].isNull()), 0)[
        "value"
    ]


def classify_json(text: Column) -> Column:
    """Return ``object``, ``array`` or ``scalar`` if the text is exactly one valid JSON value, else null.

    The parser ignores trailing content after the first value. To detect it, the text is embedded as both
    an object value and an array element, followed by its own hash as a sentinel. Only a single value is
    valid in both positions and lets the parser reach the sentinel.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(
        lit('{"a":'), text, lit(',"b":['), text, lit('],"seal":'), sentinel, lit("}")
    )
    first_char = regexp_extract(text, r"[^ \t\r\n]", 0)
    json_type = (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .otherwise("scalar")
    )
    return when(parse(wrapped, "seal string")["seal"] == sentinel, json_type)


def extract_array_elements(text: Column, *path: str) -> Column:
    """Extract the array elements at ``path`` in valid JSON as structs of ``json`` text and an ``is_object`` flag."""
    schema = reduce(
        lambda inner, name: f"struct<{name}: {inner}>", reversed(path), "array<string>"
    )

    def build_element(raw: Column, tagged: Column) -> Column:
        quoted = btrim(to_json(F.array(raw)), lit("[]"))
        serialized = when(tagged.startswith(" "), quoted).otherwise(
            coalesce(raw, lit("null"))
        )
        return struct(
            serialized.alias("json"),
            tagged.startswith("{").eqNullSafe(True).alias("is_object"),
        )

    def parse_elements(source: Column) -> Column:
        return zip_with(
            *(
                reduce(getitem, path, parse(doc, schema))
                for doc in (source, _tag_string_values(source))
            ),
            build_element,
        )

    return _parse_with_depth_fallback(parse_elements, text)


def objects_in(text: Column, *path: str) -> Column:
    """Return the JSON text of each element from :func:`extract_array_elements`, with null for non-objects."""
    return transform(
        extract_array_elements(text, *path),
        lambda element: when(element["is_object"], element["json"]),
    )


def infer_object_schemas(text: Column, array_name: str | None = None) -> Column:
    """Infer the schema of a valid JSON object, or of each object in its ``array_name`` array. Always returns an array.

    Each schema lists the top-level members with their exact ``field`` name and the ``json_type`` of their token.
    """
    type_lookup = map_from_arrays(
        lit(list(_TYPE_BY_FIRST_CHAR)), lit(list(_TYPE_BY_FIRST_CHAR.values()))
    )

    def infer_field(member: Column) -> Column:
        token_type = coalesce(
            try_element_at(type_lookup, left(member["value"], lit(1))), lit("number")
        )
        json_type = when(member["value"].isNull(), "null").otherwise(token_type)
        return struct(member["name"].alias("field"), json_type.alias("json_type"))

    def extract_objects(body: Column) -> Column:
        matching_members = F.filter(
            _extract_members(body), lambda member: member["name"] == array_name
        )
        arrays = F.filter(
            F.slice(reverse(matching_members)["value"], 1, 1),
            lambda value: value.startswith("["),
        )
        elements = transform(
            arrays,
            lambda array: _parse_with_depth_fallback(
                partial(parse, schema="array<string>"), array
            ),
        )
        return F.filter(flatten(elements), lambda element: element.startswith("{"))

    # Rewrite each key as a separate value to bypass the parser's key length limit.
    next_key_pattern = rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}(?!\s*:))*+)("{_STRING_TAIL_PATTERN})\s*:'
    records = F.array(
        regexp_replace(_tag_string_values(text), next_key_pattern, '$1"":$2,"":')
    )
    if array_name:
        records = flatten(transform(records, extract_objects))
    return transform(
        records,
        lambda record: array_distinct(transform(_extract_members(record), infer_field)),
    )


def _extract_members(text: Column) -> Column:
    """Extract ``name`` and ``value`` structs from a rewritten object whose values alternate keys and values."""

    def pair_keys_and_values(parts: Column) -> Column:
        keys = F.filter(parts, lambda _, index: index % 2 == 0)
        return transform(
            keys,
            lambda key, index: struct(
                key.alias("name"), parts[2 * index + 1].alias("value")
            ),
        )

    parts = _parse_with_depth_fallback(
        lambda source: map_values(parse(source, "map<string, string>")), text
    )
    return transform(F.array(parts), pair_keys_and_values)[0]


def truncate_long_keys(text: Column) -> Column:
    """Truncate keys over the parser's limit to 10,000 characters, without changing whether the JSON is valid.

    The parser accepts keys of up to 50,000 UTF-16 code units. Non-BMP characters take two units, so they
    are temporarily doubled to measure key length.
    """
    length_lookahead = rf"(?={_STRING_CHAR_PATTERN}{{{_MAX_KEY_LENGTH + 1}}}+)"
    prefix_pattern = rf"(?:{_NON_BMP_CHAR_PATTERN}{{2}}|{_ESCAPED_SURROGATE_PAIR_PATTERN}|{_STRING_CHAR_PATTERN}){{10000}}+"
    key_or_string = rf'(?s)("{length_lookahead}{prefix_pattern}){_STRING_CHAR_PATTERN}*+("\s*:)|("{_STRING_TAIL_PATTERN}?)'
    doubled = regexp_replace(text, _NON_BMP_CHAR_PATTERN, "$0$0")
    truncated = regexp_replace(
        regexp_replace(doubled, key_or_string, "$1$2$3"),
        f"({_NON_BMP_CHAR_PATTERN}){_NON_BMP_CHAR_PATTERN}",
        "$1",
    )
    return when(octet_length(text) > _MAX_KEY_LENGTH, truncated).otherwise(text)


def _tag_string_values(text: Column) -> Column:
    """Prefix string values in valid JSON with a space to distinguish them from other types when read as text."""
    return regexp_replace(
        text, rf'("{_STRING_TAIL_PATTERN}\s*:)|(")({_STRING_TAIL_PATTERN})', "$1$2 $3"
    )


def _parse_with_depth_fallback(
    parse_fn: Callable[[Column], Column], text: Column
) -> Column:
    """Parse valid JSON; if the result is null, retry with containers at the maximum nesting depth emptied."""

    def append_within_depth(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )
        appended = when(
            least(depth, acc["depth"]) < _MAX_NESTING_DEPTH, concat(acc["kept"], token)
        )
        return struct(
            depth.alias("depth"), appended.otherwise(acc["kept"]).alias("kept")
        )

    tokens = regexp_extract_all(
        text, lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|"{_STRING_TAIL_PATTERN})++'), 0
    )
    truncated = aggregate(
        tokens,
        struct(lit(0).alias("depth"), lit("").alias("kept")),
        append_within_depth,
    )["kept"]
    fallback = transform(F.array(truncated), lambda source: parse_fn(source))[0]
    return coalesce(
        parse_fn(text), when(size(tokens) > 2 * _MAX_NESTING_DEPTH, fallback)
    )
