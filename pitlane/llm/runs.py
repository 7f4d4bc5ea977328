"""Runs of neighbouring words as array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with the value computed once.

    A lambda variable holds it. A column of an inner projection would not do: Spark
    may put its expression in place of its name when it moves filters down, and so
    evaluate it for every element of an array.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_runs(words: Column, size: int, each: Callable[..., Column]) -> Column:
    """``each`` of every ``size`` words in a row; of all words if there are fewer."""

    def runs(w: Column) -> Column:
        made = F.transform(w, lambda x, i: each(x, *(F.get(w, i + k) for k in range(1, size))))
        return F.slice(made, F.lit(1), F.greatest(F.size(w) - (size - 1), F.lit(1)))

    return let(words, runs)
