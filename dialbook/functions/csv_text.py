"""Parsing of CSV text stored in a column.

Spark's CSV reader requires files that share one schema, whereas each upload is a column value
with its own header. All regex quantifiers below are possessive, so matching takes linear time and
constant stack space regardless of cell length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delimiters used by spreadsheets, most common first.
DELIMITERS = ",;\t|"

_BOM = b"\xef\xbb\xbf"
_INSIDE_QUOTES = '(?:[^"]++|"")*+'
_LINE_END = r"\r?(?:\n|\z)"


def strip_bom(content: Column) -> Column:
    """Remove one leading UTF-8 byte order mark, if present."""
    without_bom = F.substr(content, F.lit(len(_BOM) + 1))
    return F.when(F.startswith(content, F.lit(_BOM)), without_bom).otherwise(content)


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def _cell_pattern(delimiter: str) -> str:
    """Build a regex for one cell. An unterminated quote matches to the end of the text."""
    return rf'(?:"{_INSIDE_QUOTES}"?+)?+(?:[^{delimiter}\r\n]++|(?!{_LINE_END})\r)*+'


def split_records(text: Column, delimiters: str = ",") -> Column:
    """Split CSV text into raw records, skipping empty lines and preserving quoted line breaks."""
    cell = _cell_pattern(delimiters)
    return F.regexp_extract_all(
        text, F.lit(f"(?!{_LINE_END}){cell}(?:[{delimiters}]{cell})*+"), 0
    )


def split_cells(record: Column, delimiter: str = ",") -> Column:
    """Split a record into cells, stripping enclosing quotes and unescaping doubled quotes."""
    pattern = f'[{delimiter}]((?:"{_INSIDE_QUOTES})?+[^{delimiter}]*+)'
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(delimiter), record), F.lit(pattern), 1
    )
    return F.when(record.contains('"'), F.transform(raw_cells, _unquote)).otherwise(
        F.split(record, "\\" + delimiter)
    )


def _unquote(cell: Column) -> Column:
    content = F.regexp_extract(cell, rf'\A"({_INSIDE_QUOTES})', 1)
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def _well_formed_cell_pattern(delimiters: str) -> str:
    return f'(?:"{_INSIDE_QUOTES}"|(?!")[^{delimiters}]*+)'


def has_broken_quotes(record: Column, delimiters: str = ",") -> Column:
    """Return whether any quoted cell is unterminated or has text after its closing quote."""
    cell = _well_formed_cell_pattern(delimiters)
    return record.contains('"') & ~record.rlike(
        rf"\A{cell}(?:[{delimiters}]{cell})*+\z"
    )


def has_more_cells_than(record: Column, count: int) -> Column:
    """Return whether a comma-separated record has more than ``count`` cells."""
    return record.rlike(rf"\A(?:{_well_formed_cell_pattern(',')},){{{count}}}+")


def ends_inside_quotes(line: Column) -> Column:
    """Return whether a line, parsed as the start of a record, ends inside a quoted cell."""
    return line.contains('"') & line.rlike(
        rf'\A(?:{_well_formed_cell_pattern(",")},)*+"{_INSIDE_QUOTES}\z'
    )


def closes_open_quotes(line: Column) -> Column:
    """Return whether a line, parsed as the continuation of a quoted cell, closes it correctly."""
    return line.contains('"') & line.rlike(rf'\A{_INSIDE_QUOTES}"(?:,|\z)')


def guess_delimiter(header: Column) -> Column:
    """Return the most frequent of :data:`DELIMITERS` in a header line."""
    candidates = (
        F.struct(
            F.regexp_count(header, F.lit(f"[{d}]")),
            F.lit(-rank),
            F.lit(d).alias("delimiter"),
        )
        for rank, d in enumerate(DELIMITERS)
    )
    return F.greatest(*candidates)["delimiter"]


def dispatch_by_delimiter(
    delimiter: Column, build_expr: Callable[[str], Column]
) -> Column:
    """Build an expression for each of :data:`DELIMITERS` and select by the row's delimiter."""
    return F.coalesce(*(F.when(delimiter == d, build_expr(d)) for d in DELIMITERS))


def join_cells(cells: Column) -> Column:
    """Join cells into a fully quoted, comma-separated record. Nulls become empty strings."""
    escaped = F.transform(cells, lambda cell: F.replace(cell, F.lit('"'), F.lit('""')))
    return F.concat(F.lit('"'), F.array_join(escaped, '","', ""), F.lit('"'))
