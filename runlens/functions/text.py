"""Text comparison rules.

Natural keys compare ignoring case and trailing spaces (the log database's default
collation). ``fold`` gives the comparison form; stored values keep their spelling.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status members that the failure measure counts, in folded form.
FAILURE_STATUSES = ("failed", "error")


def fold(col: Column | str) -> Column:
    """Lower case with trailing spaces removed; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def is_failure_status(col: Column | str) -> Column:
    """True when a status reads Failed or Error, ignoring case and trailing spaces."""
    return F.coalesce(fold(col).isin(*FAILURE_STATUSES), F.lit(False))
