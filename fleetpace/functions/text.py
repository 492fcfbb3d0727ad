"""Expressions for normalizing, filling and displaying manually entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Uppercase text and trim trailing spaces for comparison. Accents are preserved."""
    return F.upper(F.rtrim(text))


def normalize_columns(*col_names: str) -> list[Column]:
    """Apply :func:`normalize_text` to each column, preserving its name."""
    return [normalize_text(name).alias(name) for name in col_names]


def is_not_blank(text: Column | str) -> Column:
    """Return true unless the text is null, empty or only spaces. The result is never null."""
    return F.coalesce(F.rtrim(text) != "", F.lit(False))


def normalize_text_or_null(text: Column | str) -> Column:
    """Return the normalized text, or null if it is blank."""
    return F.when(is_not_blank(text), normalize_text(text))


def normalize_columns_or_null(*col_names: str) -> list[Column]:
    """Like :func:`normalize_columns`, but convert blank values to null."""
    return [normalize_text_or_null(name).alias(name) for name in col_names]


def fill_blank(text: Column, fallback: Column) -> Column:
    """Replace blank text with ``fallback``. Unlike ``coalesce``, this covers empty strings too."""
    return F.when(is_not_blank(text), text).otherwise(fallback)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only plain spaces."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def escape_html(text: Column) -> Column:
    """Escape text for use as the content of an HTML element."""
    for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text
