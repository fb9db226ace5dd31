"""Spelling of channel names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CHANNELS = ("Whatsapp", "Chat", "Email")


def tidy_channel(text: Column | str) -> Column:
    """One of CHANNELS where the text equals it but for case, white space and hyphens, else the text."""
    text = F.col(text) if isinstance(text, str) else text
    letters = F.lower(F.regexp_replace(text, r"[\s\p{Z}\-]", ""))
    return F.coalesce(*[F.when(letters == name.lower(), F.lit(name)) for name in CHANNELS], text)
