"""Normalization of the catalog's free-text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def normalize_language(language: Column) -> Column:
    """Trim and lowercase a language, returning null if the result is empty."""
    return empty_to_null(F.lower(F.trim(language)))


def normalize_title(title: Column) -> Column:
    """Trim and lowercase a title and collapse repeated spaces, returning null if the result is empty."""
    return empty_to_null(F.regexp_replace(F.lower(F.trim(title)), " +", " "))
