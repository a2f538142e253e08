"""Source code mappings and helpers for evaluating named rules."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from chartfold.functions import ColumnOrName, as_column
from chartfold.functions.text import folded


@dataclass(frozen=True)
class CodeMapping:
    """Canonical values and their normalized codes, with a default for unmapped codes."""

    meanings: Mapping[str | bool, Sequence[str]]
    default: str | bool | None = None

    @cached_property
    def _by_code(self) -> Column:
        mapping = {
            code: value for value, codes in self.meanings.items() for code in codes
        }
        return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))

    def listed_meaning(self, code: ColumnOrName) -> Column:
        """Look up a code already normalized with `folded`, returning null if it is unmapped."""
        return try_element_at(self._by_code, code)

    def decode(self, raw_code: ColumnOrName) -> Column:
        """Map a raw code to its canonical value, ignoring case, accents and padding."""
        return coalesce(self.listed_meaning(folded(raw_code)), lit(self.default))


# Code sets used by the source systems.
GENDER = CodeMapping(
    {"male": ("M", "H", "HOMME", "MALE", "1"), "female": ("F", "FEMME", "FEMALE", "2")},
    default="unknown",
)
OPPOSITION = CodeMapping(
    {
        True: ("O", "OUI", "TRUE", "1", "OPPOSE", "OPPOSEE"),
        False: ("N", "NON", "FALSE", "0"),
    }
)
NUMBER_STATUS = CodeMapping({"retired": ("DEPRECIE",)}, default="kept")
ADDRESS_TYPE = CodeMapping({"old": ("ANCIENNE", "OLD")}, default="home")


def nullify_unknown_gender(gender: ColumnOrName) -> Column:
    """Replace `unknown` with null in a decoded gender column."""
    gender = as_column(gender)
    return when(gender != GENDER.default, gender)


def _names_if_true(rules: Mapping[str, Column]) -> list[Column]:
    return [when(condition, name) for name, condition in rules.items()]


def first_matching_rule(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the name of the first matching rule. Null conditions are treated as false."""
    return coalesce(*_names_if_true(rules), lit(default))


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return the names of all matching rules as an array, in rule order."""
    return array_compact(array(*_names_if_true(rules)))
