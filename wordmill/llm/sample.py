"""Bounded samples: the rows with the smallest hashes, found without sorting all rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def among_lowest(hashed: Column, n: int, size: Column) -> Column:
    """Whether a 64-bit hash is low enough to be one of the ``n`` smallest of ``size``.

    About 2 * n + 50 hashes pass, whatever the size, so that only these are
    sorted. That fewer than n pass is next to impossible.
    """
    return (hashed.cast("double") + 2.0**63) * size < (2.0 * n + 50) * 2.0**64
