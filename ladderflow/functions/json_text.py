"""Spark SQL expressions for JSON encoding and strict decoding."""

import re
from collections.abc import Mapping, Sequence

from ladderflow.functions.literals import sql_name, sql_string
from ladderflow.functions.oversized_json import (
    flatten_nested_json,
    may_exceed_limits,
    shorten_oversized_tokens,
)

_UNESCAPED_CHARS = r'[^"\\\x00-\x1f]*+'
_STRING = rf'"{_UNESCAPED_CHARS}(?:\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{{4}}){_UNESCAPED_CHARS})*+"'
_INTEGER = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_NUMBER = _INTEGER + r"(?:\.[0-9]{1,40}+)?+(?:[eE][+-]?+[0-9]{1,3}+)?+"
_TOKEN_PATTERNS = {"number": _NUMBER, "integer": _INTEGER, "string": _STRING}

_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)


def encode_json_object(columns: Sequence[str]) -> str:
    """Serialize the columns, in the given order, as a UTF-8 encoded JSON object."""
    return f"binary(to_json(struct({', '.join(map(sql_name, columns))})))"


def decode_utf8_strict(value: str) -> str:
    """Decode bytes as UTF-8; null if they are invalid."""
    return f"try_validate_utf8(string({value}))"


def decode_utf8_lenient(value: str) -> str:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and null with an empty string."""
    return f"coalesce(make_valid_utf8(string({value})), '')"


def is_simple_json_object(text: str, field_types: Mapping[str, str]) -> str:
    """Check whether the text is a JSON object with standard spacing and only known, correctly typed fields.

    ``field_types`` maps each known key to ``string``, ``integer`` or ``number``. A match guarantees
    that ``from_json`` won't coerce or ignore anything. Text that doesn't match may still be valid.
    """
    member_patterns = []
    for json_type, token_pattern in _TOKEN_PATTERNS.items():
        if keys := [
            re.escape(key) for key in field_types if field_types[key] == json_type
        ]:
            member_patterns.append(f'(?:{"|".join(keys)})": ?+{token_pattern}')
    member_pattern = f'"(?:{"|".join(member_patterns)})'
    object_pattern = rf"\A\{{{member_pattern}(?:, ?+{member_pattern})*+\}}\z"
    return f"(({text} RLIKE {sql_string(object_pattern)}) IS TRUE)"


def starts_with_json_object(text: str) -> str:
    """Check whether JSON text starts with an object rather than an array or a scalar."""
    return rf"({text} RLIKE r'\A\s*+\{{')"


def parse_json_with_checksum(text: str) -> str:
    """Parse ``[text, checksum of text]`` as a variant, for use with :func:`extract_verified_json`.

    Spark's parser stops after the first value and ignores trailing content. The checksum is the
    second element only if the text was exactly one value.

    Unpaired surrogates have no UTF-8 encoding and are replaced with U+FFFD first. Otherwise Spark
    would store them as a literal ``?`` and raise later if that produced duplicate keys.
    """
    sanitized = f"regexp_replace({text}, r'{_UP_TO_LONE_SURROGATE}', '$1\ufffd')"
    checksum_suffix = f"',' || string(xxhash64({text}))"
    elements = f"if({may_exceed_limits(text)}, {flatten_nested_json(shorten_oversized_tokens(sanitized), checksum_suffix)}, {sanitized} || {checksum_suffix})"
    return f"try_parse_json('[' || {elements} || ']')"


def extract_verified_json(parsed: str, text: str) -> str:
    """Extract the parsed value as a variant; null unless the text is exactly one strict JSON value."""
    checksum_matches = f"try_variant_get({parsed}, '$[1]', 'bigint') = xxhash64({text})"
    return f"if({checksum_matches}, variant_get({parsed}, '$[0]'), NULL)"


def member(document: str, key: str) -> str:
    """Get a top-level field as a variant; null if the key is absent or the document is not an object."""
    path = f'$["{key}"]'
    return f"variant_get({document}, {sql_string(path)})"


def json_type_of(value: str) -> str:
    """Return a variant's JSON type: string, integer (64-bit), number, boolean, null, array or object."""
    type_map = (
        "map('STRI', 'string', 'BIGI', 'integer', 'DECI', 'number', 'DOUB', 'number',"
        " 'BOOL', 'boolean', 'VOID', 'null', 'ARRA', 'array', 'OBJE', 'object')"
    )
    return f"{type_map}[left(schema_of_variant({value}), 4)]"
