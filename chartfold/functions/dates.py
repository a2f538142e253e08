"""Date parsing, formatting and comparison."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, month, regexp_replace, when, year

from chartfold.functions import ColumnOrName, as_column

# Date formats used by the source systems.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")

_FIELD_PATTERNS = {"yyyy": "((?!0000)[0-9]{4})", "MM": "([0-9]{2})", "dd": "([0-9]{2})"}
_FIELD = re.compile("|".join(_FIELD_PATTERNS))


def _format_to_regex(layout: str) -> str:
    if sorted(_FIELD.findall(layout)) != sorted(_FIELD_PATTERNS):
        raise ValueError(
            f"A date layout needs yyyy, MM and dd once each, not {layout!r}."
        )
    return _FIELD.sub(lambda match: _FIELD_PATTERNS[match[0]], re.escape(layout))


def parsed_date(text: ColumnOrName, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a date that exactly matches one of the given formats, or return null.

    Padded values fail to parse; pass `trimmed(text)` to accept them. A single regex rewrites
    all formats to ISO order, avoiding the exception that Spark's date parser raises and
    catches for every non-matching format.
    """
    fields = _FIELD.findall(" ".join(layouts))
    iso_replacement = "-".join(
        "".join(
            f"${group}"
            for group, field in enumerate(fields, start=1)
            if field == iso_field
        )
        for iso_field in _FIELD_PATTERNS
    )
    pattern = rf"(?s)\A(?:{'|'.join(map(_format_to_regex, layouts))}|.*)\z"
    return regexp_replace(text, pattern, iso_replacement).try_cast("date")


def date_layout(text: ColumnOrName, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Detect the format of a date string, returning null if `parsed_date` cannot parse it."""
    text = as_column(text)
    matches = [
        when(text.rlike(rf"\A{_format_to_regex(layout)}\z"), layout)
        for layout in layouts
    ]
    return when(parsed_date(text, layouts).isNotNull(), coalesce(*matches))


def iso_text(day: ColumnOrName) -> Column:
    """Format a date as `yyyy-MM-dd`, regardless of the session time zone."""
    return as_column(day).cast("string")


def is_valid_on(end_date: ColumnOrName, day: date) -> Column:
    """Check whether `end_date` is on or after `day`. A null end date is open-ended."""
    return coalesce(as_column(end_date) >= day, lit(True))


def age_in_years(birth_date: ColumnOrName, day: date) -> Column:
    """Compute the age in completed years as of `day`."""
    before_birthday = (
        month(birth_date) * 100 + F.day(birth_date) > day.month * 100 + day.day
    )
    return day.year - year(birth_date) - before_birthday.cast("int")
