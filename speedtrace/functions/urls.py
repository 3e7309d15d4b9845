"""The series-key rule for page URLs.

The time-series store keys page series by URL with the plain-HTTP scheme and
the port removed.  The rule is deliberately simple and is kept exactly,
because existing series are keyed by its output:

1. Find the first ``http://`` (case-sensitive) anywhere in the text.  Without
   one the text is returned unchanged, so ``https://`` URLs keep scheme and port.
2. ``rest`` is the text after it; anything before it is dropped.
3. If ``rest`` has no colon, or starts with one, the key is ``rest``.
4. Otherwise the key is ``rest`` up to its first colon, followed by ``rest``
   from its first slash when it has one.

Null stays null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = "http://"


def series_key(col: Column | str) -> Column:
    """Apply the series-key rule to a string column."""
    text = F.col(col) if isinstance(col, str) else col
    at = F.instr(text, SCHEME)
    rest = F.substring(text, at + len(SCHEME), F.lit(2147483647))
    colon = F.instr(rest, ":")
    slash = F.instr(rest, "/")
    host = F.substring(rest, F.lit(1), colon - 1)
    tail = F.when(slash > 0, F.substring(rest, slash, F.lit(2147483647))).otherwise(F.lit(""))
    return (
        F.when(at == 0, text)
        .when(colon <= 1, rest)
        .otherwise(F.concat(host, tail))
    )
