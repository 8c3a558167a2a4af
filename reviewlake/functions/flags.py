"""Review flags and vote ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vote_share(part, whole) -> Column:
    """``part / whole`` where there are votes at all, else 0.0. Missing votes count as none."""
    share = F.coalesce(_col(part), F.lit(0)) / _col(whole).cast("double")
    return F.coalesce(F.when(_col(whole) > 0, share), F.lit(0.0))


def verified_flag(c="verified_purchase") -> Column:
    """1 when the value, with spaces trimmed at both ends and upper-cased, is 'Y'; else 0."""
    return F.coalesce(F.upper(F.trim(_col(c))) == F.lit("Y"), F.lit(False)).cast("int")
