"""String column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_GROUP_LENGTH = 12


def normalize_upper(s: Column) -> Column:
    """Trim leading and trailing spaces and upper-case."""
    return F.upper(F.trim(s))


def full_name(first: Column, last: Column) -> Column:
    """``first last``; null when either part is null (``concat`` propagates null)."""
    return F.concat(first, F.lit(" "), last)


def label_of(*parts: Column) -> Column:
    """Parts joined by single spaces, skipping nulls (``concat_ws``)."""
    return F.concat_ws(" ", *parts)


def block_group(home_block: Column) -> Column:
    """Census block group: the first 12 characters of a 15-digit block id."""
    return F.substring(home_block, 1, BLOCK_GROUP_LENGTH)


def format_id(n: Column, width: int = 10) -> Column:
    """Zero-padded decimal id; null stays null instead of becoming the text ``null``."""
    return F.when(n.isNotNull(), F.format_string(f"%0{width}d", n))
