"""Extract typed fields from JSON payloads in which each field has several key aliases.

A field lists its keys in priority order, using dot notation for nested objects. Field kinds
differ in when they fall back to the next key:

=============  ===========  =========  ==============
kind           missing key  JSON null  invalid value
=============  ===========  =========  ==============
text, flag     next key     next key   (always valid)
time           next key     next key   null
number         next key     null       null
date           next key     next key   next key
first_number   next key     next key   next key
=============  ===========  =========  ==============
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame

from fundlake.functions.numbers import numeral_to_decimal, to_decimal
from fundlake.functions.text import literal

_ISO_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_CLOCK = r"\d\d(?::\d\d(?::\d\d(?:\.\d+)?)?)?"
_ZONE = r" ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?)"
_DATE_PATTERN = literal(rf"^{_ISO_DAY}(?:[T ]|\z)")
_TIME_PATTERN = literal(rf"^({_ISO_DAY}(?:[T ]{_ISO_CLOCK}|\z))(?:{_ZONE})?\z")

# Lowercase strings that are parsed as false.
FALSE_STRINGS = ("false", "f", "no", "n", "off", "0")

# Generated randomly per process so that a payload cannot forge it.
_END_SENTINEL = f"end_{uuid4().hex}"

# Spark parses an unquoted number as a double if it has an exponent or over 38 digits. The first
# pattern is a cheap pre-check; the others locate each such number, skipping strings and safe ones.
_PRECISION_LOSS_PATTERN = literal(r"[:,\[]\s*+-?[\d.]++(?:[eE]|(?<=[\d.]{39}))")
_INEXACT_NUMBER = r"-?(?=[\d.]{39}|[\d.]++[eE])(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}])"
_NEXT_INEXACT_NUMBER = literal(
    rf"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!{_INEXACT_NUMBER})[-\d.]++)*+)({_INEXACT_NUMBER})"""
)

# Regex fast path: plain values need no JSON decoding, so capture groups extract them verbatim.
# Text accepts fewer unquoted values than numbers do, as the parser would normalize the others.
# Numbers, dates and times match only if well formed, so they can be cast without more validation.
_PLAIN_CHARACTER = r'[^"\\\x00-\x1f]'
_PLAIN_TEXT = rf'"({_PLAIN_CHARACTER}++)"|(0|[1-9]\d*+|true|false)|null'
_PLAIN_NUMERAL = r'"(-?\d++(?:[.,]\d++)?)"|(-?(?:0|[1-9]\d*+)(?:\.\d++)?)'
_PLAIN_NUMBER = f"{_PLAIN_NUMERAL}|null"
_PLAIN_DATE = rf'"({_ISO_DAY})(?:"|[T ]{_PLAIN_CHARACTER}*+")|null'
_PLAIN_TIME = rf'"({_ISO_DAY}(?:[T ]{_ISO_CLOCK}|(?=")))(?:"|{_ZONE}")|null'
# Larger payloads go to the JSON parser, whose own size limits determine whether they are readable.
_MAX_PLAIN_PAYLOAD_BYTES = 100_000


@dataclass(frozen=True)
class Field:
    """Specification for extracting one typed value from a payload.

    ``texts`` are candidate expressions over the parsed ``record``; the value is the first non-null
    result of applying ``convert`` to them. ``plain`` matches the JSON values eligible for the regex
    fast path. ``cast``, if given, replaces ``convert`` for those already validated values.
    """

    kind: str
    keys: tuple[str, ...]
    texts: tuple[str, ...]
    convert: Callable[[str], str]
    key_type: str = "string"
    plain: str = _PLAIN_TEXT
    cast: Callable[[str], str] | None = None


def text(*keys: str) -> Field:
    """Read the first non-null value as a string, serializing other types as compact JSON."""
    return Field("text", keys, _coalesce_keys_as_string(keys), str)


def upper_text(*keys: str) -> Field:
    """Read a string and convert it to uppercase, e.g. for tickers."""
    return Field("upper_text", keys, _coalesce_keys_as_string(keys), "upper({})".format)


def digits(*keys: str) -> Field:
    """Read a string and strip non-digits, e.g. for registry numbers. The result may be empty."""
    return Field(
        "digits",
        keys,
        _coalesce_keys_as_string(keys),
        "regexp_replace({}, '[^0-9]', '')".format,
    )


def flag(*keys: str) -> Field:
    """Read a boolean that is true unless the lowercased value is in ``FALSE_STRINGS``."""
    false_literals = ", ".join(map(literal, FALSE_STRINGS))

    def convert(value: str) -> str:
        return f"coalesce(lower({value}) NOT IN ({false_literals}), true)"

    return Field("flag", keys, _coalesce_keys_as_string(keys), convert)


def time(*keys: str) -> Field:
    """Read an ISO timestamp in the source's local time; any offset is dropped, not applied."""
    cast = "try_cast({} AS timestamp_ntz)".format

    def convert(value: str) -> str:
        return cast(f"nullif(regexp_extract({value}, {_TIME_PATTERN}), '')")

    return Field(
        "time",
        keys,
        _coalesce_keys_as_string(keys),
        convert,
        plain=_PLAIN_TIME,
        cast=cast,
    )


def date(*keys: str) -> Field:
    """Read the first value starting with a valid ISO date, skipping partial and day-first dates."""
    cast = "try_cast({} AS date)".format

    def convert(value: str) -> str:
        return cast(f"if({value} RLIKE {_DATE_PATTERN}, left({value}, 10), NULL)")

    return Field(
        "date", keys, _cast_keys_to_strings(keys), convert, plain=_PLAIN_DATE, cast=cast
    )


def number(*keys: str) -> Field:
    """Read a decimal from the first key that is present, even if its value is JSON null."""
    return _decimal_field("number", keys, _coalesce_keys_as_string(keys))


def first_number(*keys: str) -> Field:
    """Read a decimal from the first key that holds a valid number."""
    return _decimal_field("first_number", keys, _cast_keys_to_strings(keys))


def number_outcome(*keys: str) -> Field:
    """Report the ``number`` parse status for these keys: absent, json_null, invalid or parsed."""
    first_present = _coalesce_keys(keys)
    text_expr = f"if(is_variant_null({first_present}), '{_END_SENTINEL}', string({first_present}))"

    def convert(value: str) -> str:
        return f"""CASE WHEN {value} IS NULL THEN 'absent'
                        WHEN {value} = '{_END_SENTINEL}' THEN 'json_null'
                        WHEN {to_decimal(value)} IS NULL THEN 'invalid'
                        ELSE 'parsed' END"""

    return Field(
        "number_outcome", keys, (text_expr,), convert, "variant", _PLAIN_NUMERAL
    )


def parse_records(
    raw: DataFrame, record_type: str, keep: Sequence[str] = (), payload: str = "payload"
) -> DataFrame:
    """Parse ``payload`` into ``record``, a struct or map that is null if the payload is malformed.

    A valid payload is exactly one JSON object with no duplicate keys at any level. Spark's parser
    ignores trailing content after the first value, so the payload is parsed as the first element
    of an array whose second element must be the end sentinel.
    """
    wrapped = f"""try_parse_json(concat('[', {payload}, ',{{"{_END_SENTINEL}":true}}]')) AS wrapped"""
    record = f"""CASE WHEN try_variant_get(wrapped, '$[1].{_END_SENTINEL}') IS NOT NULL
                       AND try_variant_get(wrapped, '$[2]') IS NULL
                      THEN try_variant_get(wrapped, '$[0]', {literal(record_type)}) END AS record"""
    return raw.selectExpr(*keep, wrapped).selectExpr(*keep, record)


def read_fields(
    raw: DataFrame,
    fields: Mapping[str, Field],
    keep: Sequence[str] = (),
    skipped: Sequence[Field] = (),
) -> DataFrame:
    """Return the ``keep`` columns, ``readable`` and one typed column per field for each raw row.

    Plain payloads use a single-regex fast path, which matches but ignores ``skipped`` fields. Other
    payloads are parsed and traversed once, regardless of the number of keys. Unquoted numbers that
    would be parsed as doubles are quoted first to preserve their precision.
    """
    plain_expr = f"""if(startswith(picked, '{_END_SENTINEL}'), split(picked, '"'), NULL) AS plain"""
    extract_expr, plain_texts = _extract_plain_values(fields, skipped)
    extracted_df = raw.selectExpr("*", f"{extract_expr} AS picked")
    fallback_payload = f"""CASE WHEN plain IS NOT NULL THEN NULL
                     WHEN payload RLIKE {_PRECISION_LOSS_PATTERN}
                     THEN regexp_replace(payload, {_NEXT_INEXACT_NUMBER}, '$1"$2"') ELSE payload END"""
    parsed_df = parse_records(
        extracted_df.selectExpr("*", plain_expr),
        _build_record_schema(fields.values()),
        [*keep, "plain"],
        fallback_payload,
    )
    text_exprs, value_exprs = [], []
    for field_index, (name, field) in enumerate(fields.items(), start=1):
        candidates = {
            f"_text_{field_index}_{i}": expr for i, expr in enumerate(field.texts)
        }
        text_exprs += (
            f"{_force_codegen_split(expr)} AS {column}"
            for column, expr in candidates.items()
        )
        parsed_value = _coalesce_expr(map(field.convert, candidates))
        plain_value = (field.cast or field.convert)(plain_texts[name])
        value_exprs.append(
            f"{_force_codegen_split(f'if(plain IS NULL, {parsed_value}, {plain_value})')} AS {name}"
        )
    readable_expr = "plain IS NOT NULL OR record IS NOT NULL AS readable"
    text_df = parsed_df.selectExpr(*keep, "plain", readable_expr, *text_exprs)
    typed_df = text_df.selectExpr(*keep, "readable", *value_exprs)
    # Catalyst pushes filters below projections, which would repeat the parse for every key that a
    # filter references. A generator blocks this predicate pushdown, even if it yields a single row.
    columns = ", ".join(["readable", *fields])
    return typed_df.selectExpr(*keep, f"inline(array(struct({columns})))")


def _decimal_field(
    kind: str, keys: tuple[str, ...], text_exprs: tuple[str, ...]
) -> Field:
    return Field(
        kind, keys, text_exprs, to_decimal, "variant", _PLAIN_NUMBER, numeral_to_decimal
    )


def _force_codegen_split(expression: str) -> str:
    """Repeat an expression so subexpression elimination evaluates it once in a separate method.

    Inlining all fields generates a method too large for the JVM to JIT-compile, which is far slower.
    """
    return f"greatest({expression}, {expression})"


def _record_field_expr(key: str) -> str:
    return ".".join(["record", *(f"`{segment}`" for segment in key.split("."))])


def _coalesce_expr(expressions: Iterable[str]) -> str:
    return f"coalesce({', '.join(expressions)})"


def _coalesce_keys(keys: Iterable[str]) -> str:
    return _coalesce_expr(map(_record_field_expr, keys))


def _coalesce_keys_as_string(keys: Iterable[str]) -> tuple[str]:
    return (f"string({_coalesce_keys(keys)})",)


def _cast_keys_to_strings(keys: Iterable[str]) -> tuple[str, ...]:
    return tuple(f"string({_record_field_expr(key)})" for key in keys)


def _extract_plain_values(
    fields: Mapping[str, Field], skipped: Sequence[Field]
) -> tuple[str, dict[str, str]]:
    """Build the fast-path extraction expression and each field's text expression over ``plain``.

    The extraction yields the end sentinel and the slot values delimited by double quotes, or the
    unchanged payload if it is not plain. A plain payload is a flat object of plain values in which
    every key belongs to a slot and no slot appears twice, so it is always readable.
    """
    slots = _slots([*fields.values(), *skipped])
    slot_patterns = {
        slot: field.plain
        for field, field_slots in slots.items()
        for slot in field_slots
    }
    member_patterns, group_refs, guard_group = [], {}, 1
    for slot, value_pattern in slot_patterns.items():
        # The empty guard group has a negative lookahead on itself, so a slot can match only once.
        member_pattern = (
            rf'"(?:{"|".join(slot)})": ?((?!\{guard_group}))(?:{value_pattern})'
        )
        member_patterns.append(rf'(?:{member_pattern}(?:, ?(?=")|\}}\z))?+')
        next_group = guard_group + 1 + re.compile(value_pattern).groups
        group_refs[slot], guard_group = (
            "".join(f"${group}" for group in range(guard_group + 1, next_group)),
            next_group,
        )
    # Members in field order match in a single iteration; other orders need several.
    pattern = rf'^\{{(?:(?="){"".join(member_patterns)})++\z'
    selected_slots = [
        *dict.fromkeys(slot for field in fields.values() for slot in slots[field])
    ]
    replacement = '"'.join([_END_SENTINEL, *map(group_refs.get, selected_slots)])
    extract_expr = (
        f"regexp_replace(payload, {literal(pattern)}, {literal(replacement)})"
    )
    slot_exprs = {
        slot: f"nullif(plain[{i}], '')"
        for i, slot in enumerate(selected_slots, start=1)
    }
    text_exprs = {
        name: _coalesce_expr([*map(slot_exprs.get, slots[field]), "string(NULL)"])
        for name, field in fields.items()
    }
    return (
        f"if(octet_length(payload) <= {_MAX_PLAIN_PAYLOAD_BYTES}, {extract_expr}, payload)",
        text_exprs,
    )


def _slots(fields: Sequence[Field]) -> dict[Field, list[tuple[str, ...]]]:
    """Map each field to its slots (groups of key aliases for the fast path), in priority order.

    A field with no shared keys has a single slot. Text fields that share a key have one slot per
    key. Nested keys, and keys shared with non-text fields, fall back to the JSON parser.
    """
    key_counts = Counter(key for field in fields for key in field.keys)
    non_text_keys = {
        key for field in fields if field.plain != _PLAIN_TEXT for key in field.keys
    }
    shared_keys = {key for key, count in key_counts.items() if count > 1}
    slots = {}
    for field in fields:
        keys = tuple(
            key
            for key in field.keys
            if key.isidentifier() and key not in shared_keys & non_text_keys
        )
        slots[field] = (
            [keys]
            if keys and shared_keys.isdisjoint(keys)
            else [(key,) for key in keys]
        )
    return slots


def _build_record_schema(fields: Iterable[Field]) -> str:
    """Build the nested struct schema that covers every key of the given fields.

    JSON null becomes SQL null in a string field but is preserved in a variant field, which is how
    it stops a number from falling back to the next key.
    """
    schema_tree: dict = {}
    for field in fields:
        for key in field.keys:
            *parents, leaf = key.split(".")
            node = schema_tree
            for parent in parents:
                node = node.setdefault(parent, {})
            if (
                not isinstance(node, dict)
                or node.get(leaf, field.key_type) != field.key_type
            ):
                raise ValueError(f"key {key!r} is read in two incompatible ways")
            node[leaf] = field.key_type
    return _build_struct_type(schema_tree)


def _build_struct_type(schema_tree: dict) -> str:
    struct_fields = (
        f"`{name}`: {_build_struct_type(node) if isinstance(node, dict) else node}"
        for name, node in schema_tree.items()
    )
    return f"struct<{', '.join(struct_fields)}>"
