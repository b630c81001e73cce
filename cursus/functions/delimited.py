"""Column expressions for parsing semicolon-delimited text.

Spark's CSV reader requires a single encoding and column count per scan, does not number rows, and
cannot split files with multiline cells. These expressions parse any mix of files in one scan.

A cell that starts with a double quote extends to its closing quote and may contain delimiters, line
breaks and escaped (doubled) quotes. A quote anywhere else is treated as a literal character.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8 = "utf-8"
LATIN1 = "latin-1"

# Possessive quantifiers keep matching linear in time and avoid stack overflows on large cells.
_QUOTED_BODY = r'[^"]*+(?:""[^"]*+)*+'
_OPENING_QUOTE = r'(?<![^;\n])"'
RECORD_PATTERN = rf'(?:[^"\r\n]++|{_OPENING_QUOTE}{_QUOTED_BODY}"?+|"|\r(?!\n))++'
_SEPARATOR_AND_CELL = rf';((?:"{_QUOTED_BODY}"?+)?+[^;]*+)'
_COMPLETE_CELLS = rf'(?:(?:"{_QUOTED_BODY}"|(?!"))[^;]*+;)*+'
_UNCLOSED_QUOTE = rf'{_COMPLETE_CELLS}"{_QUOTED_BODY}'


def detect_encoding(content: Column) -> Column:
    """Return ``utf-8`` if the content is valid UTF-8, else ``latin-1``. Nulls are preserved."""
    return F.when(F.is_valid_utf8(content.cast("string")), UTF8).when(
        content.isNotNull(), LATIN1
    )


def decode(content: Column, encoding: Column) -> Column:
    """Decode binary content as UTF-8 or Latin-1, depending on ``encoding``."""
    return F.when(encoding == UTF8, content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def strip_bom(text: Column) -> Column:
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def records(text: Column) -> Column:
    """Split text into an ordered array of records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first record, or null if there is none, without parsing the rest."""
    return F.regexp_substr(text, F.lit(RECORD_PATTERN))


def leading_records(text: Column, count: int) -> Column:
    """Return the prefix of ``text`` that contains its first ``count`` :func:`records`."""
    return F.regexp_extract(text, rf"^(?:(?:\r?\n)*+{RECORD_PATTERN}){{0,{count}}}+", 0)


def raw_cells(record: Column) -> Column:
    """Split a record into cells, preserving quotes; see :func:`unquote`."""
    return F.when(
        record.contains('"'),
        F.regexp_extract_all(
            F.concat(F.lit(";"), record), F.lit(_SEPARATOR_AND_CELL), 1
        ),
    ).otherwise(F.split(record, ";"))


def unquote(cell: Column) -> Column:
    """Remove the enclosing quotes from a quoted cell and unescape its doubled quotes."""
    quoted_text = F.regexp_extract(cell, f'^"({_QUOTED_BODY})', 1)
    suffix = F.regexp_replace(cell, f'^"{_QUOTED_BODY}"?+', "")
    return F.when(
        cell.startswith('"'),
        F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(cell)


def ends_inside_quotes(line: Column, *, starts_inside: bool) -> Column:
    """Check whether a quoted cell is still open at the end of a physical line."""
    if starts_inside:
        return line.rlike(rf'^{_QUOTED_BODY}(?:"[^;]*+;{_UNCLOSED_QUOTE})?+\z')
    return line.contains('"') & line.rlike(rf"^{_UNCLOSED_QUOTE}\z")
