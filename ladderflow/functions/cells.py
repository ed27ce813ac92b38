"""Spark SQL expressions for parsing CSV lines whose column count is only known at runtime.

``from_csv`` requires one schema for all rows and can't distinguish a short line from one with
trailing empty fields, so lines with varying schemas are split here instead.
"""

from ladderflow.functions.literals import sql_strings

# Field values that are treated as null.
MISSING_MARKERS = ("", "N/A", "NaN")

_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_UNQUOTE_FIELD_SQL = """if(cell LIKE '"%"', replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
_YEARLY_FILE_PATTERN = r"(?:\A|/)([0-9]{4})\.csv\z"


def strip_carriage_return(line: str) -> str:
    """Strip the trailing carriage return left by a CRLF line ending."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"


def split_csv_line(line: str) -> str:
    """Split a CSV line into unquoted, untrimmed fields. Commas inside quotes are not delimiters."""
    raw_fields = f"regexp_extract_all({line} || ',', r'{_CSV_FIELD_PATTERN}')"
    return f"""if(contains({line}, '"'), transform({raw_fields}, cell -> {_UNQUOTE_FIELD_SQL}), split({line}, ','))"""


def null_if_missing(text: str) -> str:
    """Replace missing-value markers with null."""
    return f"if({text} IN ({sql_strings(MISSING_MARKERS)}), NULL, {text})"


def extract_year_from_path(path: str) -> str:
    """Extract the year from a path with a file name like ``2017.csv``; null for other names."""
    return (
        f"int(nullif(regexp_extract(right({path}, 9), r'{_YEARLY_FILE_PATTERN}'), ''))"
    )
