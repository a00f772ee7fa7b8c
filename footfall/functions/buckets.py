"""Fixed-width time buckets on a grid anchored at an origin.

A bucket is the half-open interval ``[b, b + width)`` with
``b = origin + width * floor((t - origin) / width)``. ``pmod`` keeps the
arithmetic exact for rows before the origin, where integer division would
round toward zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, str):
        return F.col(c)
    return F.lit(c)


def bucket_start(t, width: int, origin) -> Column:
    """Start of the bucket of width ``width`` holding ``t`` on a grid through ``origin``."""
    t = _col(t)
    return t - F.pmod(t - _col(origin), F.lit(int(width)))


def on_closed_edge(t, width: int, origin) -> Column:
    """True when ``t`` lies exactly on a bucket boundary after the origin.

    With buckets closed at both ends such a row also belongs to the bucket
    before its own.
    """
    t = _col(t)
    o = _col(origin)
    return (t > o) & (F.pmod(t - o, F.lit(int(width))) == 0)


def span_mark(t, width: int, block: int) -> Column:
    """A 64-bit number with one bit set: which span of ``width`` of its block holds ``t``.

    Blocks of ``block``, at most 63 spans, lie on the grid through 0. Marks of
    one block are joined with ``bit_or``.
    """
    place = F.floor(F.pmod(_col(t), F.lit(int(block))) / width).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def marked_spans(marks, start, width: int, block: int) -> Column:
    """The starts of the spans that ``marks`` has for the block at ``start``, in ascending order."""
    places = F.array(*[F.lit(i) for i in range(block // width)])
    held = F.filter(places, lambda i: F.call_function("getbit", _col(marks), i) == 1)
    return F.transform(held, lambda i: _col(start) + i * F.lit(int(width)).cast("long"))
