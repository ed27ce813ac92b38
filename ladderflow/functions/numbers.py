"""Spark SQL expressions for strict number parsing and exact arithmetic on stored scores."""

from typing import Literal

AVERAGE_TYPE = "decimal(7,4)"

_INTEGER_PATTERN = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def is_integer_text(text: str) -> str:
    """Check whether the text is an integer, allowing a sign and surrounding spaces."""
    return f"({text} RLIKE r'{_INTEGER_PATTERN}')"


def is_finite(number: str) -> str:
    """Check whether a double is finite. NaN fails the comparison because Spark orders it above infinity."""
    return f"(abs({number}) < double('infinity'))"


def parse_number(text: str) -> str:
    """Parse the text as a double; null unless it is a finite decimal number.

    A cast alone would also accept ``inf``, ``NaN``, ``0.5d`` and hexadecimal numbers.
    """
    number = f"try_cast({text} AS double)"
    return f"if({is_finite(number)} AND {text} RLIKE r'{_DECIMAL_PATTERN}', {number}, NULL)"


def score_sum(score: str) -> str:
    """Compute the exact sum of a score column with three decimal places.

    Precision 8 is the widest input that Spark still sums as 64-bit integers, and leaves room
    for 10^14 scores.
    """
    return f"sum(cast({score} AS decimal(8,3)))"


def rounded_mean(total: str, count: str = "count(*)") -> str:
    """Compute ``total / count``, rounded once to four decimal places (HALF_UP); null if there are no rows.

    ``round(avg(x), 4)`` would round twice, since Spark's decimal average has a scale of 7.
    """
    return f"cast(try_divide({total}, {count}) AS {AVERAGE_TYPE})"


def safe_divide(numerator: str, denominator: str = "count(*)") -> str:
    """Return the unrounded quotient as a double; null if the denominator is zero."""
    return f"double(try_divide({numerator}, {denominator}))"


def deviation(value: str, stddev_type: Literal["pop", "samp"]) -> str:
    """Compute a group's population or sample standard deviation; exactly zero if all values are equal."""
    return f"(stddev_{stddev_type}({value}) * int({has_multiple_values(value)}))"


def has_multiple_values(value: str) -> str:
    """Check whether a group contains at least two distinct values.

    Comparing the variance to zero is unreliable, as merging partial variances adds floating-point error.
    """
    return f"(min({value}) < max({value}))"
