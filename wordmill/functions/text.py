"""Column-level text rules.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of characters other than space, tab, LF, CR and
# form feed. Vertical tab, no-break space and zero-width space are token
# characters.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# One line together with its terminator (CRLF, lone CR or LF); the last line
# of a file needs no terminator.
LINE_PATTERN = r"[^\r\n]*(?:\r\n|\r|\n)|[^\r\n]+"

# Separator between word and file name in an index row key.
ROW_KEY_SEPARATOR = "#2~v&8Z#"

# Text that follows every item of a merged translation list.
LIST_ITEM_SUFFIX = " | "

# Characters trimmed from both ends of a dictionary item: U+0000 to U+0020.
C0_AND_SPACE = "".join(chr(code) for code in range(0x21))

BYTE_ORDER_MARK = "﻿"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text``, in order; empty for blank or null text."""
    return F.coalesce(F.regexp_extract_all(col_of(text), F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def raw_lines(text: Column | str) -> Column:
    """Array of the lines of ``text``, each still ending in its terminator."""
    return F.coalesce(F.regexp_extract_all(col_of(text), F.lit(LINE_PATTERN), 0), F.array().cast("array<string>"))


def strip_terminator(line: Column | str) -> Column:
    """Drops the CR, LF or CRLF at the end of one raw line."""
    return F.rtrim(col_of(line), F.lit("\r\n"))


def base_name(path: Column | str) -> Column:
    """Text after the last '/' of a path."""
    return F.substring_index(col_of(path), "/", -1)


def directory(path: Column | str) -> Column:
    """Text before the last '/' of a path ('' for a bare name)."""
    p = col_of(path)
    return F.when(F.instr(p, "/") > 0, F.regexp_extract(p, r"^(.*)/[^/]*$", 1)).otherwise(F.lit(""))


def is_hidden_name(path: Column | str) -> Column:
    """True when the base name starts with '_' or '.', as temporary and hidden files do."""
    name = base_name(path)
    return name.startswith("_") | name.startswith(".")


def trim_c0(item: Column | str) -> Column:
    """Trims every character from U+0000 to U+0020 at both ends."""
    return F.btrim(col_of(item), F.lit(C0_AND_SPACE))


def first_space_key(line: Column | str, sep: str = " ") -> Column:
    """Text before the first ``sep`` (a space by default), or the whole line when it has none."""
    return F.substring_index(col_of(line), sep, 1)


def first_space_value(line: Column | str, sep: str = " ") -> Column:
    """Text after the first ``sep``, or '' when the line has none."""
    ln = col_of(line)
    pos = F.instr(ln, sep)
    return F.when(pos > 0, ln.substr(pos + len(sep), F.lit(2147483647))).otherwise(F.lit(""))


def list_items(value: Column | str, sep: str = ",") -> Column:
    """Comma-separated items, each trimmed of U+0000..U+0020, empty ones dropped."""
    parts = F.split(col_of(value), _regex_literal(sep))
    return F.filter(F.transform(parts, trim_c0), lambda x: x != F.lit(""))


def row_key(word: Column | str, filename: Column | str, sep: str = ROW_KEY_SEPARATOR) -> Column:
    """Index row key: word, separator, file name, with nothing escaped."""
    return F.concat(col_of(word), F.lit(sep), col_of(filename))


def file_name_from_row_key(key: Column | str, sep: str = ROW_KEY_SEPARATOR) -> Column:
    """Text after the first separator of a row key."""
    k = col_of(key)
    pos = F.instr(k, sep)
    return F.when(pos > 0, k.substr(pos + F.lit(len(sep)), F.lit(2147483647)))


def dictionary_target(source: Column | str) -> Column:
    """Target language code of a dictionary volume path ``dict/qaa-<target>/...``."""
    return F.regexp_extract(col_of(source), r"dict/qaa-([^/]*)/", 1)


def merged_list(items: Column) -> Column:
    """Items each followed by ' | ' (so 'a', 'b' give 'a | b | ')."""
    return F.concat(F.array_join(items, LIST_ITEM_SUFFIX), F.when(F.size(items) > 0, F.lit(LIST_ITEM_SUFFIX)).otherwise(F.lit("")))


def _regex_literal(s: str) -> str:
    import re

    return re.escape(s)
