"""Spark SQL expressions that rewrite JSON to fit within the limits of Spark's parser.

The parser rejects nesting beyond 1,000 levels, numbers over 1,000 digits and keys over 50,000
characters. Validation only inspects top-level fields and the types of nested values, so the rare
document that might exceed a limit is rewritten in a way that preserves those and any syntax errors.
"""

from collections.abc import Callable

_MAX_DEPTH = 990
_MAX_DIGITS = 990
_MAX_KEY_BYTES = 50_000

_QUOTED = r'"(?:[^"\\]++|\\.?)*+"?'
_TOKEN = rf'(?s){_QUOTED}(?:\s*+:)?|[-+.0-9eE]++|[^-+.0-9eE"]++'
_BRACKET_SEGMENT = rf'(?s).(?:[^\[\]{{}}"]++|{_QUOTED})*+'
_STRICT_NUMBER = r"\A-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+\z"
_STRICT_KEY = (
    r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"[ \t\r\n]*+:\z'
)


def may_exceed_limits(text: str) -> str:
    """Cheaply check whether the text may exceed a parser limit, with no false negatives and few false positives."""
    size = f"octet_length({text})"
    open_bracket_count = f"{size} - octet_length(replace(replace({text}, '['), '{{'))"
    has_long_number = f"{text} RLIKE '(?<![-+.0-9eE])[-+.0-9eE]{{{_MAX_DIGITS}}}'"
    return f"({size} >= {_MAX_DIGITS} AND ({size} > {_MAX_KEY_BYTES} OR {open_bracket_count} > {_MAX_DEPTH} OR {has_long_number}))"


def shorten_oversized_tokens(text: str) -> str:
    """Replace each oversized number with the nearest double and each oversized key with its SHA-256 digest."""
    is_oversized_number = (
        f"octet_length(token) >= {_MAX_DIGITS} AND token RLIKE r'{_STRICT_NUMBER}'"
    )
    is_oversized_key = (
        f"octet_length(token) > {_MAX_KEY_BYTES} AND token RLIKE r'{_STRICT_KEY}'"
    )
    shortened = (
        f"CASE WHEN {is_oversized_number} THEN replace(string(double(token)), 'Infinity', '1e999')"
        f""" WHEN {is_oversized_key} THEN '"overlong key ' || sha2(token, 256) || '":' ELSE token END"""
    )
    return f"array_join(transform(regexp_extract_all({text}, r'{_TOKEN}', 0), token -> {shortened}), '')"


def flatten_nested_json(text: str, separator: str) -> str:
    """Empty the nested containers, then append ``separator`` and each extracted container, prefixed by a comma.

    The extracted containers have their own children emptied too, so the result is shallow but is a
    valid list of values only if the whole input was valid. It is built by splitting the text at
    brackets and sorting the segments by nesting depth.
    """

    def build_fragments(segments: str, is_opening: bool) -> str:
        # The n-th opening (or closing) bracket, at segment index i, follows i - n brackets of the opposite type.
        depth_before, depth_after = (
            ("2 * n - s.i", "2 * n - s.i + 1")
            if is_opening
            else ("s.i - 2 * n", "s.i - 2 * n - 1")
        )
        comma = f"if({is_opening} AND {depth_after} > 2, ',', '')"
        matching_segments = f"filter({segments}, s -> (left(s.text, 1) NOT IN (']', '}}')) = {is_opening})"
        # A nested container's brackets are emitted at its own level and as an empty placeholder in its parent.
        is_nested = f"greatest({depth_before}, {depth_after}) > 2"
        bracket = f"struct(greatest({depth_before}, 2) level, s.i i, if({is_nested}, left(s.text, 1), '') text)"
        segment = (
            f"struct(greatest({depth_after}, 2) level, s.i i, {comma} || s.text text)"
        )
        return f"flatten(transform({matching_segments}, (s, n) -> array({bracket}, {segment})))"

    def concat_by_level(segments: str) -> str:
        separator_fragment = f"array(struct(3 level, -1 i, {separator} text))"
        fragments = f"concat({build_fragments(segments, True)}, {build_fragments(segments, False)}, {separator_fragment})"
        return f"array_join(sort_array({fragments}).text, '')"

    # The prepended space opens level 1 (outside the document), so the root container is at level 2.
    raw_segments = f"regexp_extract_all(' ' || {text}, r'{_BRACKET_SEGMENT}', 0)"
    return _bind_once(
        f"transform({raw_segments}, (text, i) -> struct(i i, text text))",
        concat_by_level,
    )


def _bind_once(value: str, build_expr: Callable[[str], str]) -> str:
    return f"transform(array({value}), once -> {build_expr('once')})[0]"
