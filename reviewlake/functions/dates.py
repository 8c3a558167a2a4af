"""Date parsing and month labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A four-digit year, a two-digit month and a two-digit day joined by '-', and nothing else.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(c) -> Column:
    """Parse 'yyyy-MM-dd' text naming a real calendar day; anything else gives NULL.

    The shape check keeps near misses such as '2015-8-3' or a trailing time out, and
    ``try_cast`` turns impossible days such as '2015-02-30' into NULL in every session setting.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_TEXT), text.try_cast("date"))


def month_label(c) -> Column:
    """The date's four-digit year and two-digit month as 'yyyy-MM'; NULL for a NULL date."""
    return F.date_format(_col(c), "yyyy-MM")
