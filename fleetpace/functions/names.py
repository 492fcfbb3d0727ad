"""Person name normalization for matching despite common data entry errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented uppercase letters and their ASCII equivalents.
_ACCENTED = "ÁÀÂÃÄÇÉÈÊËÍÌÎÏÑÓÒÔÕÖÚÙÛÜ"
_UNACCENTED = "AAAAACEEEEIIIINOOOOOUUUU"


def normalize_name(name: Column | str) -> Column:
    """Uppercase a name, remove accents and punctuation, and collapse whitespace."""
    unaccented = F.regexp_replace(
        F.translate(F.upper(name), _ACCENTED, _UNACCENTED), r"\p{M}|'", ""
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def short_name(normalized_name: Column | str) -> Column:
    """Abbreviate the middle words of a normalized name to initials, leaving numbers intact."""
    return F.regexp_replace(normalized_name, r"(?<= \p{L})\p{L}+(?= )", "")


def first_word(normalized_name: Column | str) -> Column:
    """Return the first word of a normalized name."""
    return F.substring_index(normalized_name, " ", 1)


def drop_first_word(normalized_name: Column | str) -> Column:
    """Return a normalized name without its first word, or null for a single-word name."""
    return F.nullif(F.regexp_extract(normalized_name, " (.*)", 1), F.lit(""))
