"""Text cleaning for free-text comments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters mapped to plain ASCII for display: the bullet and curly double quotes.
BULLET = "•"
LEFT_DOUBLE_QUOTE = "“"
RIGHT_DOUBLE_QUOTE = "”"


def clean_text(text) -> Column:
    """Display form of a comment.

    Removes every carriage return, turns each line feed into ``<br>``, the
    bullet into ``-`` and curly double quotes into a straight one.  Apostrophes,
    other characters and white space stay; nothing is escaped.
    """
    t = F.col(text) if isinstance(text, str) else text
    t = F.replace(t, F.lit("\r"), F.lit(""))
    t = F.replace(t, F.lit("\n"), F.lit("<br>"))
    t = F.replace(t, F.lit(BULLET), F.lit("-"))
    t = F.replace(t, F.lit(LEFT_DOUBLE_QUOTE), F.lit('"'))
    return F.replace(t, F.lit(RIGHT_DOUBLE_QUOTE), F.lit('"'))


def decode_latin1(binary) -> Column:
    """Decode bytes written in ISO-8859-1."""
    b = F.col(binary) if isinstance(binary, str) else binary
    return F.decode(b, "ISO-8859-1")
