"""Text normalization shared by all jobs. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lower,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from chartfold.functions import ColumnOrName, as_column

# Uppercase French accented letters and their ASCII replacements; lowercase forms are derived.
ACCENTED_CHARS = "ÉÈÊËÀÂÄÙÛÜÎÏÔÖÇ"
UNACCENTED_CHARS = "EEEEAAAUUUIIOOC"


def trimmed(text: ColumnOrName) -> Column:
    """Trim spaces and convert empty strings to null. Tabs and non-breaking spaces are kept."""
    stripped = trim(text)
    return when(stripped != "", stripped)


def without_accents(text: ColumnOrName) -> Column:
    """Strip French accents. Other letters, such as œ or ñ, are unchanged."""
    return translate(
        text,
        ACCENTED_CHARS + ACCENTED_CHARS.lower(),
        UNACCENTED_CHARS + UNACCENTED_CHARS.lower(),
    )


def _normalize_whitespace(text: ColumnOrName) -> Column:
    return regexp_replace(trimmed(text), r"\s+", " ")


def folded(text: ColumnOrName) -> Column:
    """Normalize names and codes for comparison: `' Le  Gué'` becomes `'LE GUE'`."""
    return without_accents(upper(_normalize_whitespace(text)))


def folded_lower(text: ColumnOrName) -> Column:
    """Normalize like `folded`, but to lowercase: `' Le  Gué'` becomes `'le gue'`."""
    return without_accents(lower(_normalize_whitespace(text)))


def titled(text: ColumnOrName) -> Column:
    """Format place names for display: `'VAL-sur-Zé bas'` becomes `'Val-sur-ze Bas'`."""
    return initcap(folded_lower(text))


def capitalised(text: ColumnOrName) -> Column:
    """Title-case given names for display, preserving accents and internal whitespace."""
    return initcap(lower(trimmed(text)))


def is_digits(text: ColumnOrName, length: int | None = None) -> Column:
    """Check whether the text contains only ASCII digits, exactly `length` of them if given."""
    quantifier = "+" if length is None else f"{{{length}}}"
    return as_column(text).rlike(rf"\A[0-9]{quantifier}\z")
