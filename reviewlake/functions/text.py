"""Text measures: Unicode-aware stripping, word counts and character lengths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip() removes it: tab, line feed, vertical tab, form feed,
# carriage return, the four information separators 0x1C-0x1F, space, next line (0x85),
# no-break space (0xA0), ogham space mark (0x1680), the spaces U+2000-U+200A, line and paragraph
# separators (0x2028, 0x2029), narrow no-break space (0x202F), medium mathematical space (0x205F)
# and ideographic space (0x3000). A byte-order mark (U+FEFF) is not white space.
UNICODE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Characters that separate words: space, tab, line feed, vertical tab, form feed and carriage
# return. Other Unicode spaces (such as the no-break space) are part of a word.
WORD_SEPARATORS = r" \t\n\x0B\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode_space(c) -> Column:
    """Remove leading and trailing Unicode white space (see ``UNICODE_SPACE``).

    Spark's ``trim`` with a character set does this in one pass without a regular expression.
    """
    return F.trim(_col(c), F.lit(UNICODE_SPACE))


def word_count(c) -> Column:
    """Number of maximal runs of non-separator characters; 0 for NULL, empty or blank text."""
    return F.coalesce(F.regexp_count(_col(c), F.lit(f"[^{WORD_SEPARATORS}]+")), F.lit(0)).cast(
        "int"
    )


def char_length(c, missing_as_zero: bool = False) -> Column:
    """Number of Unicode code points, untrimmed; optionally 0 instead of NULL."""
    n = F.length(_col(c))
    return (F.coalesce(n, F.lit(0)) if missing_as_zero else n).cast("int")
