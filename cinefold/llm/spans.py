"""Native expressions for spans: structs of ``start`` and ``end``, in code points, end exclusive.

One text may have very many spans, so none of these takes time in the square of their number.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array of non-negative numbers, by doubling the stride."""

    def step(so_far: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            so_far, lambda own, n: combine(own, F.zeroifnull(F.get(so_far, n - stride)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")), values, step
        )

    return bind_once(numbers, scan)


def extract_spans(text: Column, spans: Column) -> Column:
    """The piece of ``text`` under each span. A fixed-width encoding finds each without a scan."""

    def piece(wide: Column, where: Column) -> Column:
        part = F.substring(
            wide, 4 * where["start"] + 1, 4 * (where["end"] - where["start"])
        )
        # The decoder takes one leading byte-order mark away, which must not be the text's own.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), part), "UTF-32")

    return bind_once(
        F.encode(text, "UTF-32"),
        lambda wide: F.transform(spans, lambda where: piece(wide, where)),
    )
