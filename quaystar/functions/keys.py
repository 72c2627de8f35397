"""Surrogate keys and formatted attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def composite_label(*cols: Column | str, sep: str = "-") -> Column:
    """Join values with ``sep`` without escaping; NULL if any part is NULL.

    ``concat`` is used rather than ``concat_ws`` because the latter skips NULLs and
    would give two different rows the same label.
    """
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(c) if isinstance(c, str) else c)
    return F.concat(*parts)


def hash_key(label: Column | str) -> Column:
    """Lower-case hexadecimal MD5 of the label's UTF-8 bytes."""
    c = F.col(label) if isinstance(label, str) else label
    return F.md5(c.cast("binary"))


def direction_id(line: str = "LineRef", direction: str = "DirectionRef", destination: str = "DestinationName") -> Column:
    """Key of a direction: hash of ``line-direction-destination``."""
    return hash_key(composite_label(line, direction, destination))


def prefix_colour(col: Column | str, null_text: str | None = None) -> Column:
    """Put ``#`` before a colour code, unconditionally.

    NULL stays NULL unless ``null_text`` is given, in which case it is formatted as
    ``'#' + null_text`` (``null_text='None'`` reproduces a Python format of None).
    """
    c = F.col(col) if isinstance(col, str) else col
    if null_text is not None:
        c = F.coalesce(c, F.lit(null_text))
    return F.concat(F.lit("#"), c)
