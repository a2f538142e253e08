"""Rankings: lists of sort rules that define row order.

The same ranking can be used in windows (`sort_order`) and in aggregations, streams and array
sorts (`sort_key`). Nulls always sort last, and strings are compared by code point.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    concat,
    lit,
    min_by,
    negative,
    sort_array,
    struct,
    translate,
    unix_date,
    when,
)

from chartfold.functions import ColumnOrName, as_column


@dataclass(frozen=True)
class SortRule:
    """Sort by `value` ascending, or descending if given a `reverse` function to invert it."""

    value: Column
    reverse: Callable[[Column], Column] | None = None


Ranking = Sequence[SortRule]


def smallest(value: ColumnOrName) -> SortRule:
    """Sort values in ascending order."""
    return SortRule(as_column(value))


def prefer(condition: ColumnOrName) -> SortRule:
    """Sort true before false."""
    return SortRule(as_column(condition), lambda flag: ~flag)


def greatest(number: ColumnOrName) -> SortRule:
    """Sort numbers in descending order."""
    return SortRule(as_column(number), negative)


def latest(date_col: ColumnOrName) -> SortRule:
    """Sort dates in descending order."""
    return SortRule(as_column(date_col), lambda value: -unix_date(value))


def greatest_text(text: ColumnOrName) -> SortRule:
    """Sort strings in descending order."""
    return SortRule(as_column(text), _descending_text_key)


def _descending_text_key(text: Column) -> Column:
    """Complement each byte and append a terminator so prefixes sort after longer strings."""
    hex_digits = "0123456789ABCDEF"
    return concat(translate(F.hex(text), hex_digits, hex_digits[::-1]), lit("~"))


def sort_order(ranking: Ranking) -> list[Column]:
    """Convert a ranking to sort expressions for `orderBy`."""
    return [
        rule.value.desc_nulls_last() if rule.reverse else rule.value.asc_nulls_last()
        for rule in ranking
    ]


def sort_key(ranking: Ranking) -> Column:
    """Build a composite sort key that is smallest for the top-ranked row."""
    parts = []
    for rule in ranking:
        parts += [
            rule.value.isNull(),
            rule.reverse(rule.value) if rule.reverse else rule.value,
        ]
    return struct(*(part.alias(f"part_{index}") for index, part in enumerate(parts)))


def first_by(value: ColumnOrName, ranking: Ranking) -> Column:
    """Return `value` from each group's top-ranked row, using map-side partial aggregation."""
    return min_by(value, sort_key(ranking))


def collect_sorted_list(
    entry: Column, ranking: Ranking, condition: Column | None = None
) -> Column:
    """Aggregate `entry` into a list in ranking order, optionally filtering rows by `condition`."""
    keyed_entry = struct(sort_key(ranking).alias("place"), entry.alias("entry"))
    entries = collect_list(
        keyed_entry if condition is None else when(condition, keyed_entry)
    )
    return sort_array(entries)["entry"]
