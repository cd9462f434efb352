"""Column expressions on text shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are runs of anything but the space and the ASCII control separators.
SEPARATOR = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
WORD = WORD_CHARACTER + "+"

# Words in a shingle where an operator does not say otherwise.
SHINGLE_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for each row.

    A column that a lambda refers to may be computed anew for each element;
    a lambda's own variable is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text in order; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR + "+"), "")


def shingle_hashes(word_list: Column, size: int = SHINGLE_WORDS) -> Column:
    """One 64-bit hash for each run of ``size`` words, repeats included; none
    if there are fewer words."""
    return let(word_list, lambda w: F.slice(
        F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, size)])),
        F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(0)),
    ))


def total(values: Column) -> Column:
    """Sum of an array of whole numbers; 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))
