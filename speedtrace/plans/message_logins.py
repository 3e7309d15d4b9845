"""Messages without the logins in their URLs, so that they can be shared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOGIN = r'(?<=://|:\\/\\/)[^/\\?#"\x00-\x20]*@'
"""What stands between '://', or the same escaped in JSON, and the last '@' before the host ends."""
ONE_BYTE = "ISO-8859-1"
"""A character for every byte, so that all other bytes stay as they are, also those that aren't text."""


def without_logins(records: DataFrame) -> DataFrame:
    """The records with logins cut from their values, and how many they were (``logins``, 0 for a null value)."""
    text = F.decode("value", ONE_BYTE)
    return records.withColumns({"value": F.encode(F.regexp_replace(text, LOGIN, ""), ONE_BYTE),
                                "logins": F.coalesce(F.regexp_count(text, F.lit(LOGIN)), F.lit(0))})
