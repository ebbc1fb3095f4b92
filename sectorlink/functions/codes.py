"""Expressions for hierarchical codes: digit strings whose prefixes are their ancestors."""

from collections.abc import Mapping
from string import ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorlink.functions.logic import case_when
from sectorlink.functions.text import empty_to_null, remove_pattern


def digits_only(code: Column | str) -> Column:
    """Keep only 0-9: ``10.11-2`` becomes ``10112`` and a section letter becomes ``""``."""
    return remove_pattern(code, "[^0-9]+")


def clean_code(code: Column | str) -> Column:
    """Keep only 0-9, returning null if the code has no digits."""
    return empty_to_null(digits_only(code))


def is_section(code: Column | str) -> Column:
    """Return whether the code is a single uppercase letter. Null input returns null."""
    return F.find_in_set(code, F.lit(",".join(ascii_uppercase))) > 0


def ancestor(code: Column | str, width: int) -> Column:
    """Return the first ``width`` characters, or null if the code is shorter than that."""
    return F.when(F.length(code) >= width, F.substring(code, 1, width))


def code_at_level(code: Column | str, width: int) -> Column:
    """Return the code if it has exactly ``width`` characters, otherwise null."""
    return F.when(F.length(code) == width, F.substring(code, 1, width))


def level_name(code: Column | str, names_by_width: Mapping[int, str]) -> Column:
    """Look up the level name by exact code length. Unmapped lengths return null."""
    length = F.length(code)
    return case_when((length == width, name) for width, name in names_by_width.items())


def prefix_lengths(code: Column | str) -> Column:
    """Return the array ``[1, ..., length(code)]``, or null for a null or empty code."""
    length = F.length(code)
    return F.when(length > 0, F.sequence(F.lit(1), length))


def split_code_list(code_list: Column | str) -> Column:
    """Split a list like ``101 + 85*`` on ``+``, removing footnote asterisks but not trimming."""
    return F.split(F.replace(code_list, F.lit("*")), r"\+")
