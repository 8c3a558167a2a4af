"""Lenient integer parsing and exact half-away-from-zero rounding of means and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed before a number is read: every code point up to and including the space
# (the C0 controls), the controls DEL to U+009F, and the other Unicode white space characters
# (no-break space, ogham space mark, U+2000-U+200A, line and paragraph separators, narrow
# no-break space, medium mathematical space, ideographic space).
NUMBER_TRIM_CLASS = (
    r"[\x00-\x20\x7F-\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# After a '#' marker: trimmable characters, an optional sign, digits with an optional fraction
# (or a fraction alone; the look-ahead demands at least one digit), trimmable characters.
LENIENT_NUMBER = (
    rf"^#{NUMBER_TRIM_CLASS}*(?<sign>[+-]?)(?=\.?[0-9])(?<digits>[0-9]*)(?:\.[0-9]*)?"
    rf"{NUMBER_TRIM_CLASS}*\z"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(c) -> Column:
    """Read text as a 32-bit integer the lenient way, never raising.

    Control characters and white space are trimmed from both ends. Text made of an optional sign,
    digits and an optional fraction gives its integer part truncated toward zero ('4.5' is 4,
    '-4.9' is -4, '.5' is 0). Anything else, and values outside the 32-bit range, give NULL.

    One regular-expression replacement does all the work: a '#' is put in front of the text, and
    a number-shaped text is rewritten to its sign, a '0' and its whole digits ('-4.9' becomes
    '-04'), which ``try_cast`` reads. Any other text keeps its leading '#', which no cast accepts.
    """
    marked = F.concat(F.lit("#"), _col(c))
    return F.regexp_replace(marked, LENIENT_NUMBER, "${sign}0${digits}").try_cast("int")


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded to ``digits`` decimals, halves away from zero.

    Both inputs are whole numbers; the rounding is done in exact decimal arithmetic, so a ratio
    that is exactly a half (201 / 200 = 1.005) always rounds away from zero, which binary
    floating point cannot promise. NULL when the denominator is 0 or NULL.
    """
    scale = 10**digits
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    top = F.abs(num) * (2 * scale) + den
    bottom = den * 2
    # Exact integer quotient: subtracting the remainder first makes the division exact.
    magnitude = (top - top % bottom) / bottom
    signed = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, (signed.cast("double") / F.lit(float(scale))))


def rounded_mean(c, digits: int) -> Column:
    """Mean of the non-NULL values of an integer column, rounded half away from zero.

    An aggregate expression: use it inside ``agg``.
    """
    values = _col(c)
    return rounded_ratio(F.sum(values.cast("decimal(20,0)")), F.count(values), digits)
