"""Column expressions on texts and arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    sequence,
    sha2,
    substring,
    transform,
    unhex,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    The optimizer may inline a plain column into an array function's lambda, where it would be
    re-evaluated for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def index_range(first: Column | int, last: Column | int) -> Column:
    """Return `first` to `last` inclusive. Unlike `sequence`, this is empty if `first > last`."""
    first, last = lit(first), lit(last)
    return when(first <= last, sequence(first, last)).otherwise(
        array().cast("array<int>")
    )


def text_or_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITESPACE))


def digest(text: Column) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(text, 256), 1, 32))
