"""Column expressions for trimming text, filling defaults and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# A national institution code: seven digits and a capital letter.
_INSTITUTION_CODE_PATTERN = r"^[0-9]{7}[A-Z]\z"

_ACCENTED = "àáâäãåçèéêëìíîïñòóôöõùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def strip(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; ``trim`` would leave tabs and no-break spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming with a character set is slow and rarely needed, so check both ends first.
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    can_skip_trim = (F.least(text, last_byte) >= "!") & (
        F.greatest(text, last_byte) < "~"
    )
    return F.when(can_skip_trim, text).otherwise(F.btrim(text, F.lit(WHITE_SPACE)))


def tidy(text: Column | str) -> Column:
    """Strip whitespace and convert empty strings and the string ``nan`` to null."""
    return F.nullif(F.nullif(strip(text), F.lit("")), F.lit("nan"))


def cut(text: Column | str, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters."""
    return F.substring(text, 1, max_length)


def fill_and_truncate(text: Column | str, default: str, max_length: int) -> Column:
    """Replace null or empty text with ``default``, then truncate to ``max_length`` characters."""
    return cut(F.coalesce(F.nullif(text, F.lit("")), F.lit(default)), max_length)


def is_institution_code(code: Column) -> Column:
    """Check whether ``code`` is a well-formed national code. Returns false for null."""
    return code.isNotNull() & code.rlike(_INSTITUTION_CODE_PATTERN)


def institution_code_to_ordinal(code: Column) -> Column:
    """Map a well-formed national code to its 1-based ordinal among 260 million possible codes."""
    digits = F.substring(code, 1, 7).try_cast("bigint")
    letter = F.substring(code, 8, 1)
    return digits * 26 + F.ascii(letter) - ord("A") + 1


def fold(text: Column | str) -> Column:
    """Lowercase text and remove accents, in both composed and decomposed forms."""
    return F.translate(
        F.regexp_replace(F.lower(text), r"\p{M}+", ""), _ACCENTED, _UNACCENTED
    )


def words(text: Column | str) -> Column:
    """Normalize text with :func:`fold` and return its alphanumeric tokens in order."""
    return F.regexp_extract_all(fold(text), F.lit(r"[\p{L}\p{N}]+"), 0)
