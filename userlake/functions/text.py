"""Cleaning and normalization of names, email addresses and cities."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# State suffix of a city value: a slash followed by two uppercase letters, as in "Santos/SP".
STATE_SUFFIX = r"/([A-Z]{2})$"

# Accented Latin, Greek and Cyrillic letters are all below this code point.
_CODE_POINT_LIMIT = 0x2000


def clean_name(name: Column) -> Column:
    """Title-case a name, treating only spaces as word boundaries: ``Ana-lia Da Luz``."""
    return F.initcap(name)


def clean_email(email: Column) -> Column:
    """Lowercase an email address without trimming or validating it."""
    return F.lower(email)


def mail_address(email: Column) -> Column:
    """Trim and lowercase an email address, returning null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def mail_domain(address: Column) -> Column:
    """Return the substring after the last ``@``."""
    return F.substring_index(address, "@", -1)


def state_code(city: Column) -> Column:
    """Extract the state code from a city's suffix; empty if there is none and null for a null city."""
    return F.regexp_extract(city, STATE_SUFFIX, 1)


def state_code_or_empty(city: Column) -> Column:
    """Like :func:`state_code`, but also return an empty string for a null city."""
    return F.coalesce(state_code(city), F.lit(""))


@functools.cache
def _build_unaccent_map() -> dict[str, str]:
    """Map each accented letter to its base letter using Unicode NFD decomposition."""
    unaccent_map = {}
    for char in map(chr, range(_CODE_POINT_LIMIT)):
        base, *marks = unicodedata.normalize("NFD", char)
        if marks and all(map(unicodedata.combining, marks)):
            unaccent_map[char] = base
    return unaccent_map


def fold(text: Column) -> Column:
    """Lowercase text and strip accents, handling both precomposed characters and combining marks."""
    unaccent_map = _build_unaccent_map()
    without_marks = F.regexp_replace(F.lower(text), r"\p{M}", "")
    unaccented = F.translate(
        without_marks, "".join(unaccent_map), "".join(unaccent_map.values())
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        unaccented
    )


def city_name_key(city: Column) -> Column:
    """Normalize a city to a match key: lowercase, unaccented, trimmed and without the state suffix."""
    return F.trim(F.regexp_replace(fold(city), r"(/| - ) ?[a-z]{2}\s*$", ""))
