"""Byte-level helpers that Spark has no built-in for.

Spark has no gzip decoder for a binary column, no prefix sum over an array,
and its UTF-8 repair replaces a whole malformed sequence with one U+FFFD,
while the corpus rules want one U+FFFD per invalid byte. These three small
vectorised UDFs fill exactly those gaps. Callers pass null for the rows that
do not need them, so only the few affected rows cost Python time.
"""

from __future__ import annotations

import codecs
import gzip
import unicodedata
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PER_BYTE = "wordmill.replace-per-byte"


def _replace_one_byte(err: UnicodeDecodeError):
    return "�", err.start + 1


codecs.register_error(_PER_BYTE, _replace_one_byte)


def gunzip_or_none(data: bytes | None) -> bytes | None:
    """Decompresses a complete gzip stream (all members); None when it is cut short or not gzip."""
    if data is None:
        return None
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return None


def decode_per_byte(data: bytes | None) -> str | None:
    """UTF-8 decode that turns each invalid byte into one U+FFFD."""
    if data is None:
        return None
    if not isinstance(data, bytes):
        data = bytes(data)
    return data.decode("utf-8", _PER_BYTE)


@F.pandas_udf(T.BinaryType())
def _gunzip(content: pd.Series) -> pd.Series:
    return content.map(gunzip_or_none)


def gunzip(content):
    """Gzip-decompresses each value; null for null input and for broken streams.

    Marked nondeterministic only so that the optimizer never copies the call
    into a pushed-down filter: each value is decompressed once.
    """
    return _gunzip.asNondeterministic()(content)


@F.pandas_udf(T.BooleanType())
def gzip_complete(content: pd.Series) -> pd.Series:
    """True when a value is one or more complete gzip members; null stays null."""
    return content.map(lambda b: None if b is None else gunzip_or_none(b) is not None)


@F.pandas_udf(T.StringType())
def utf8_per_byte(content: pd.Series) -> pd.Series:
    """UTF-8 decodes each value, one U+FFFD per invalid byte; null stays null."""
    return content.map(decode_per_byte)


def exclusive_prefix_sums(lengths: pa.ListArray) -> pa.ListArray:
    """For each list of lengths, the running total before each element (0, l0, l0+l1, ...)."""
    offsets = np.asarray(lengths.offsets, dtype=np.int64)
    values = np.asarray(lengths.values.fill_null(0), dtype=np.int64)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inclusive = np.cumsum(values)
    exclusive = inclusive - values
    sizes = np.diff(offsets)
    nonempty = sizes > 0
    base = np.zeros(len(sizes), dtype=np.int64)
    base[nonempty] = exclusive[offsets[:-1][nonempty]]
    result = exclusive - np.repeat(base, sizes)
    return pa.ListArray.from_arrays(
        pa.array(offsets.astype(np.int32)), pa.array(result, type=pa.int64()), mask=lengths.is_null()
    )


@F.arrow_udf(T.ArrayType(T.LongType()))
def line_starts(lengths: pa.Array) -> pa.Array:
    """Start offset of every element given the element lengths, per row, vectorised over the batch."""
    if isinstance(lengths, pa.ChunkedArray):
        lengths = lengths.combine_chunks()
    return exclusive_prefix_sums(lengths)


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC) of each value; null stays null."""
    return text.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))
