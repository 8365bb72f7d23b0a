"""Words and word windows of a text as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words: the space and the control characters tab to carriage return.
SEPARATORS = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The runs of characters between separators, in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def count_words(text: Column) -> Column:
    """Number of words (long); 0 for a null text."""
    return F.size(words(text)).cast("long")


def window_hashes(found: Column, width: int) -> Column:
    """A 64-bit hash of every ``width`` consecutive words of the array ``found``.

    ``found`` must be a column that the same ``select`` also uses elsewhere:
    Spark then computes it once per row and not once per window.
    """
    last = F.size(found) - width + 1
    return F.when(
        last > 0, F.transform(F.sequence(F.lit(1), F.greatest(last, F.lit(1))), lambda i: F.xxhash64(F.slice(found, i, width)))
    ).otherwise(F.array().cast("array<bigint>"))


def bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` reads it inside a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def carry(df: DataFrame) -> DataFrame:
    """One struct column ``row`` with all of a table's columns.

    Columns added next to it can't clash with the table's own;
    ``select("row.*")`` restores the table.
    """
    return df.select(F.struct(*[df[f"`{c}`"] for c in df.columns]).alias("row"))
