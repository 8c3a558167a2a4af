"""Column expressions used by the cleaning, report and feature steps.

All of them are built from ``pyspark.sql.functions``, so they run inside whole-stage code
generation and need no Python worker.
"""

from reviewlake.functions.dates import month_label, strict_date
from reviewlake.functions.flags import verified_flag, vote_share
from reviewlake.functions.numbers import lenient_int, rounded_mean, rounded_ratio
from reviewlake.functions.text import char_length, strip_unicode_space, word_count

__all__ = [
    "char_length",
    "vote_share",
    "lenient_int",
    "month_label",
    "rounded_mean",
    "rounded_ratio",
    "strict_date",
    "strip_unicode_space",
    "verified_flag",
    "word_count",
]
