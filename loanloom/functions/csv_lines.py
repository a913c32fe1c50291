"""Split individual CSV lines into cells.

Spark's CSV reader applies one header to all files and lets an unclosed quote consume the input after it. Delivered
files each have their own header and may be truncated anywhere, so their lines are parsed with regexes instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of cell length.
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_COMPLETE_CELL = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
_COMPLETE_LINE = rf"\A{_COMPLETE_CELL}(?:,{_COMPLETE_CELL})*+\z"
_CELL_AFTER_COMMA = rf',((?:"{_QUOTED_CONTENT}")?+[^,]*+)'
_QUOTED_CELL_PARTS = rf'\A"({_QUOTED_CONTENT})"([^,]*+)'


def _unquote(cell: Column) -> Column:
    unescaped = replace(
        regexp_extract(cell, _QUOTED_CELL_PARTS, 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(cell, _QUOTED_CELL_PARTS, 2)
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def cells(line: Column) -> Column:
    """Split a line into an array of untrimmed cells. A quote only opens a quoted value at the start of a cell."""
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA), 1)
    return when(line.contains('"'), transform(raw_cells, _unquote)).otherwise(
        split(line, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted cell."""
    return line.contains('"') & ~line.rlike(_COMPLETE_LINE)
