"""CSV line splitting with double-quote quoting, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockroom.functions.text import BOM

# One cell: a quoted field with doubled quotes inside, or a run without commas,
# each starting at the line start or right after a separating comma.  The
# quantifiers are possessive so long quoted comments do not exhaust the stack.
CELL = r'(?<=^|,)(?:"(?:[^"]++|"")*+"|[^,]*+)'


def clean_line(line: Column, line_no: Column) -> Column:
    """Line text without its trailing CR and, on line 1, without one leading BOM."""
    # Few lines need the patterns, which cost more than the looks that spare them.
    no_cr = F.when(line.contains("\r") | ~F.is_valid_utf8(line), F.regexp_replace(line, "\r$", "")).otherwise(line)
    return F.when(line_no == 1, F.regexp_replace(no_cr, "^" + BOM, "")).otherwise(no_cr)


def split_cells(line: Column) -> Column:
    """Raw cells of a comma-separated line; quoted cells keep their quotes."""
    return F.when(line.contains('"'), F.regexp_extract_all(line, F.lit(CELL), 0)).otherwise(F.split(line, ","))


def unquote(cell: Column) -> Column:
    """Cell text with its enclosing quotes removed and doubled quotes undone."""
    quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2)
    inner = F.substring(cell, F.lit(2), F.length(cell) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def unquote_all(cells: Column) -> Column:
    """unquote applied to every element of an array of raw cells."""
    return F.transform(cells, unquote)
