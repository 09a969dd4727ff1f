"""Column expressions on words and shingles shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words are separated by ASCII white space; every other character belongs to a word.
SPACE = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words(text: Column) -> Column:
    """Array of the words in order; empty for null, empty and blank text."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, SPACE_RUN))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_hashes(text: Column, n: int) -> Column:
    """Distinct 64-bit hashes of the text's ``n``-word shingles.

    A text with fewer than ``n`` words has one shingle, its whole word
    sequence; a text without words has none. The words are bound to a lambda
    variable, so they are split once for a text and not once for a shingle.
    """
    def hashes(array: Column) -> Column:
        size = F.size(array)
        slots = F.transform(
            F.slice(array, 1, F.greatest(size - (n - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *(F.get(array, i + k) for k in range(1, n))))
        return (F.when(size == 0, F.array().cast("array<bigint>"))
                .when(size < n, F.array(F.xxhash64(F.lit(-1), F.array_join(array, " "))))
                .otherwise(F.array_distinct(slots)))

    return F.get(F.transform(F.array(words(text)), hashes), 0)
