"""Fast-path validation that recognises valid FHIR documents without parsing them.

Most documents are compact JSON with the usual elements in the usual order. A single regex match
validates them at a fraction of the cost of parsing. The pattern is conservative: anything it does
not cover, such as an escape sequence or a leap day, falls back to full validation.
"""

from pyspark.sql import Column
from pyspark.sql.functions import forall, lit, regexp_extract_all, when

from chartfold.functions import ColumnOrName, as_column
from chartfold.plans.quality.fhir_patient import (
    DAY,
    MONTH,
    PRIMITIVE_TYPES,
    VALUE_SETS,
    YEAR,
)

_TEXT = r'"[^"\\\x00-\x20][^"\\\x00-\x1f]*+"'
_URI = r'"[^"\\\x00-\x20]++"'
_DATE = f'"{YEAR}-(?!02-29|02-3|(0[469]|11)-31){MONTH}-{DAY}"'
_BOOLEAN = "(true|false)"


def _code_pattern(value_set: str) -> str:
    return f'"({"|".join(VALUE_SETS[value_set])})"'


def _array_pattern(item_pattern: str) -> str:
    return rf"\[({item_pattern}(,(?!\])|(?=\])))++\]"


def _object_pattern(*required_keys: str, **value_patterns: str) -> str:
    member_patterns = [
        rf'("{key}":{pattern}(,(?=")|(?=\}})))' + ("" if key in required_keys else "?+")
        for key, pattern in value_patterns.items()
    ]
    return r"\{(?!\})" + "".join(member_patterns) + r"\}"


_TYPICAL_PATIENT_PATTERN = _object_pattern(
    "resourceType",
    resourceType=_code_pattern("patient-resource"),
    id=f'"{PRIMITIVE_TYPES["id"][1]}"',
    identifier=_array_pattern(_object_pattern(system=_URI, value=_TEXT)),
    active=_BOOLEAN,
    name=_array_pattern(
        _object_pattern(
            use=_code_pattern("name-use"), family=_TEXT, given=_array_pattern(_TEXT)
        )
    ),
    gender=_code_pattern("administrative-gender"),
    birthDate=_DATE,
    deceasedDateTime=_DATE,
    address=_array_pattern(
        _object_pattern(
            use=_code_pattern("address-use"),
            line=_array_pattern(_TEXT),
            city=_TEXT,
            postalCode=_TEXT,
            country=_TEXT,
            period=_object_pattern(start=_DATE, end=_DATE),
        )
    ),
    extension=_array_pattern(
        _object_pattern("url", "valueBoolean", url=_URI, valueBoolean=_BOOLEAN)
    ),
)


def passes_fast_validation(json_text: ColumnOrName) -> Column:
    """Return true only if the document has no violations. A false result is inconclusive."""
    periods = regexp_extract_all(json_text, lit('"start":"(.{10}","end":".{10})'))
    periods_in_order = forall(
        periods, lambda period: period.substr(1, 10) <= period.substr(-10, 10)
    )
    return when(
        as_column(json_text).rlike(rf"\A{_TYPICAL_PATIENT_PATTERN}\z"), periods_in_order
    ).otherwise(False)
