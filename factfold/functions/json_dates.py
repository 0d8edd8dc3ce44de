"""Parse date maps stored as JSON: an object mapping keys to date arrays, or a bare date array.

Spark's JSON functions reject the whole document over one value that should just be skipped, such as
a very long number, deep nesting or a duplicate key. They also ignore trailing content after the
first value. Regular expressions avoid both problems and do not depend on session configuration.
"""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    btrim,
    coalesce,
    concat,
    flatten,
    from_json,
    get,
    lit,
    map_from_arrays,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from factfold.functions.datelists import empty_datemap
from factfold.functions.dates import parse_date

# RFC 8259 tokens. Possessive quantifiers ensure linear-time matching.
_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_LITERAL = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+|true|false|null"
_SCALAR = f"(?:{_STRING}|{_LITERAL})"


def _comma_separated_pattern(element: str) -> str:
    return f"{_WHITESPACE}(?:{element}{_WHITESPACE}(?:,{_WHITESPACE}{element}{_WHITESPACE})*+)?+"


# A flat object contains only scalars and arrays of scalars.
_FLAT_ENTRY = rf"({_STRING}){_WHITESPACE}:{_WHITESPACE}(?:(\[{_comma_separated_pattern(_SCALAR)}\])|{_SCALAR})"
_FLAT_OBJECT = (
    rf"\A{_WHITESPACE}\{{{_comma_separated_pattern(_FLAT_ENTRY)}\}}{_WHITESPACE}\z"
)
_FLAT_ARRAY = rf"\A{_WHITESPACE}\[{_comma_separated_pattern(_SCALAR)}\]{_WHITESPACE}\z"
# A sequence of valid JSON tokens ending in a closing bracket or brace.
_TOKENS = rf"\A(?:{_WHITESPACE}(?:{_SCALAR}|[\[\]{{}},:]))*+(?<=[\]}}]){_WHITESPACE}\z"
# An array or object with no nested containers, after replacing strings with s, other values with v.
_INNERMOST = r"\[(?:[sv](?:,[sv])*+)?\]|\{(?:s:[sv](?:,s:[sv])*+)?\}"


def json_kind(text: Column) -> Column:
    """Return ``'object'`` or ``'array'`` based on the first token, or null for anything else."""
    return when(text.rlike(r"\A\s*\{"), "object").when(text.rlike(r"\A\s*\["), "array")


def parse_datemap(text: Column, bare_key: str = "unknown") -> Column:
    """Parse JSON into a date map, storing the dates of a bare array under ``bare_key``.

    Invalid dates, non-array values and keys with no valid dates are skipped. Dates under duplicate
    keys are merged. Null or invalid JSON produces an empty map.
    """

    def extract_entries(flat_object: Column) -> Column:
        keys, arrays = (
            regexp_extract_all(flat_object, lit(_FLAT_ENTRY), group) for group in (1, 2)
        )
        entries = zip_with(
            keys,
            arrays,
            lambda k, a: struct(
                _unquote(k).alias("key"), _parse_date_array(a).alias("dates")
            ),
        )
        return F.filter(entries, lambda entry: size(entry["dates"]) > 0)

    def merge_entries(entries: Column) -> Column:
        def get_dates_for_key(key: Column) -> Column:
            return _union_datelists(
                F.filter(entries, lambda entry: entry["key"] == key)["dates"]
            )

        keys = sort_array(array_distinct(entries["key"]))
        return map_from_arrays(keys, transform(keys, get_dates_for_key))

    return coalesce(
        _evaluate_once(
            _evaluate_once(_to_flat_object(text, bare_key), extract_entries),
            merge_entries,
        ),
        empty_datemap(),
    )


def parse_datelist(text: Column) -> Column:
    """Return all dates ``parse_datemap`` would find, without building the map. Null if invalid."""
    arrays = regexp_extract_all(_to_flat_object(text, ""), lit(_FLAT_ENTRY), 2)
    return _union_datelists(transform(arrays, _parse_date_array))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return get(transform(array(value), func), 0)


def _union_datelists(datelists: Column) -> Column:
    return sort_array(array_distinct(flatten(datelists)))


def _unquote(string: Column) -> Column:
    unescaped = get(from_json(concat(lit("["), string, lit("]")), "array<string>"), 0)
    return when(string.contains("\\"), unescaped).otherwise(btrim(string, lit('"')))


def _parse_date_array(flat_array: Column) -> Column:
    strings = transform(regexp_extract_all(flat_array, lit(_STRING), 0), _unquote)
    return array_compact(transform(strings, parse_date))


def _to_flat_object(text: Column, bare_key: str) -> Column:
    """Normalise JSON to a flat object, replacing more deeply nested values with 0. Null if invalid."""
    wrapped = concat(lit(f"{{{json.dumps(bare_key)}:"), text, lit("}"))
    as_object = when(json_kind(text) == "array", wrapped).otherwise(text)
    return (
        when(text.rlike(_FLAT_OBJECT), text)
        .when(text.rlike(_FLAT_ARRAY), wrapped)
        .when(
            text.rlike(_TOKENS),
            when(_is_single_json_value(text), _mask_nested_values(as_object)),
        )
    )


def _is_single_json_value(tokens: Column) -> Column:
    """Check that the tokens form one JSON value by repeatedly collapsing innermost containers."""
    structure = regexp_replace(regexp_replace(tokens, _STRING, "s"), _LITERAL, "v")
    structure = regexp_replace(structure, r"\s+", "")
    steps = sequence(lit(0), regexp_count(structure, lit(r"[\[{]")))
    reduced = aggregate(
        steps, structure, lambda acc, _: regexp_replace(acc, _INNERMOST, "v")
    )
    return reduced == "v"


def _mask_nested_values(valid_object: Column) -> Column:
    def make_state(text: Column, kept_depth: Column, skipped_depth: Column) -> Column:
        """Build the accumulator: output text and nesting depths of kept and skipped containers."""
        return struct(
            text.alias("text"), kept_depth.alias("kept"), skipped_depth.alias("skipped")
        )

    def update_state(acc: Column, segment: Column) -> Column:
        text = acc["text"]
        kept_depth = acc["kept"]
        skipped_depth = acc["skipped"]
        depth_delta = (
            when(segment.isin("[", "{"), 1)
            .when(segment.isin("]", "}"), -1)
            .otherwise(0)
        )
        is_too_deep = ((segment == "{") & (kept_depth > 0)) | (
            (segment == "[") & (kept_depth > 1)
        )
        return (
            when(
                skipped_depth > 0,
                make_state(text, kept_depth, skipped_depth + depth_delta),
            )
            .when(
                is_too_deep, make_state(concat(text, lit("0")), kept_depth, depth_delta)
            )
            .otherwise(
                make_state(
                    concat(text, segment), kept_depth + depth_delta, skipped_depth
                )
            )
        )

    segment_pattern = lit(rf'[\[\]{{}}]|(?:{_STRING}|[^\[\]{{}}"]++)++')
    segments = regexp_extract_all(valid_object, segment_pattern, 0)
    return aggregate(segments, make_state(lit(""), lit(0), lit(0)), update_state)[
        "text"
    ]
