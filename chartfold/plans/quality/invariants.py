"""FHIR R4 object-level invariants, keyed by their IDs in the specification."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    exists,
    least,
    length,
    lit,
    ltrim,
    map_keys,
    size,
    substr,
    to_json,
    transform,
    when,
)

from chartfold.functions.json_members import deduplicate_members, get_object_members
from chartfold.plans.quality.fhir_patient import QUANTITY_TYPES, RESOURCE_TYPES

_UCUM = "http://unitsofmeasure.org"

# Timing event codes that mean "at a meal" and therefore cannot have an offset.
_MEAL_TIMING_CODES = ["C", "CM", "CD", "CV"]


def has_any_element(*names: str) -> Column:
    """Check whether the row's `object` has any of the elements, including extension-only ones."""
    keys = [key for name in names for key in (name, f"_{name}")]
    return arrays_overlap(map_keys("object"), lit(keys))


def _get_element(name: str, data_type: str = "string") -> Column:
    return col("object")[name].try_cast(data_type)


def _get_nested_text(value: Column, name: str) -> Column:
    return deduplicate_members(get_object_members(value))[name].try_cast("string")


def count_choice_types(name: Column) -> Column:
    """Count the distinct types of a choice element present in the row's `object`."""
    keys = transform(map_keys("object"), lambda key: ltrim(key, lit("_")))
    return size(array_distinct(F.filter(keys, lambda key: key.startswith(name))))


def _contained_resource_invariants() -> dict[str, Column]:
    meta = col("object")["meta"]
    is_referenced = array_contains("local.cited", _get_element("id")).eqNullSafe(True)
    violations = {
        "dom-2": has_any_element("contained"),
        "dom-3": ~is_referenced & ~to_json("object").contains('"#"'),
        "dom-4": coalesce(
            _get_nested_text(meta, "versionId"), _get_nested_text(meta, "lastUpdated")
        ).isNotNull(),
        "dom-5": _get_nested_text(meta, "security").isNotNull(),
    }
    return {
        rule: (col("path") != "Patient") & condition
        for rule, condition in violations.items()
    }


def _is_period_reversed() -> Column:
    start = _get_element("start")
    end = _get_element("end")
    both_have_time = least(length(start), length(end)) > len("yyyy-MM-dd")
    timestamps_reversed = start.try_cast("timestamp") > end.try_cast("timestamp")
    return when(both_have_time, timestamps_reversed).otherwise(
        (start > end) & ~start.startswith(end)
    )


def _invariants_by_type() -> dict[str, dict[str, Column]]:
    """Map each FHIR type to its invariant IDs and their violation conditions."""
    quantity_value = _get_element("value", "double")
    reference = _get_element("reference")
    trigger_type = _get_element("type")
    bounds = col("object")["low"], col("object")["high"]
    low, high = (
        _get_nested_text(bound, "value").try_cast("double") for bound in bounds
    )
    not_ucum = (has_any_element("value") & ~has_any_element("code")) | (
        _get_element("system") != _UCUM
    )
    references_container = (reference == "#") & col("path").contains(".contained[")
    resolves_locally = array_contains(
        "local.ids", substr(reference, lit(2))
    ).eqNullSafe(True)
    has_timing = count_choice_types(lit("timing")) > 0

    def has_home_use(name: str) -> Column:
        return exists(
            _get_element(name, "array<variant>"),
            lambda item: _get_nested_text(item, "use") == "home",
        )

    type_rules = {
        "Extension": {
            "ext-1": has_any_element("extension")
            == (count_choice_types(lit("value")) > 0)
        },
        "Period": {"per-1": _is_period_reversed()},
        "ContactPoint": {
            "cpt-2": has_any_element("value") & ~has_any_element("system")
        },
        "Attachment": {
            "att-1": has_any_element("data") & ~has_any_element("contentType")
        },
        "Reference": {
            "ref-1": reference.startswith("#")
            & ~resolves_locally
            & ~references_container
        },
        "PatientContact": {
            "pat-1": ~has_any_element("name", "telecom", "address", "organization")
        },
        "Narrative": {
            "txt-1": _get_element("div").rlike(
                r"(?i)<(script|form|base|link|frame|iframe|object|head|body)\b|<[^>]*\son\w+\s*="
            ),
            "txt-2": _get_element("div").rlike(r"\A(\s|<(?!img)[^>]*+>)*+\z"),
        },
        "Organization": {
            "org-1": ~has_any_element("identifier", "name"),
            "org-2": has_home_use("address"),
            "org-3": has_home_use("telecom"),
        },
        "Age": {"age-1": not_ucum | (quantity_value <= 0)},
        "Count": {
            "cnt-3": not_ucum
            | (_get_element("code") != "1")
            | (quantity_value % 1 != 0)
        },
        "Distance": {"dis-1": not_ucum},
        "Duration": {
            "drt-1": has_any_element("code")
            & ~(has_any_element("value") & _get_element("system").eqNullSafe(_UCUM))
        },
        "SimpleQuantity": {"sqty-1": has_any_element("comparator")},
        "Range": {"rng-2": low > high},
        "Ratio": {
            "rat-1": has_any_element("numerator") != has_any_element("denominator")
        },
        "TimingRepeat": {
            "tim-1": has_any_element("duration") & ~has_any_element("durationUnit"),
            "tim-2": has_any_element("period") & ~has_any_element("periodUnit"),
            "tim-4": _get_element("duration", "double") < 0,
            "tim-5": _get_element("period", "double") < 0,
            "tim-6": has_any_element("periodMax") & ~has_any_element("period"),
            "tim-7": has_any_element("durationMax") & ~has_any_element("duration"),
            "tim-8": has_any_element("countMax") & ~has_any_element("count"),
            "tim-9": has_any_element("offset")
            & (
                ~has_any_element("when")
                | arrays_overlap(
                    _get_element("when", "array<string>"), lit(_MEAL_TIMING_CODES)
                )
            ),
            "tim-10": has_any_element("timeOfDay") & has_any_element("when"),
        },
        "Expression": {"exp-1": ~has_any_element("expression", "reference")},
        "CodeFilter": {
            "drq-1": has_any_element("path") == has_any_element("searchParam")
        },
        "DateFilter": {
            "drq-2": has_any_element("path") == has_any_element("searchParam")
        },
        "TriggerDefinition": {
            "trd-1": has_any_element("data") & has_timing,
            "trd-2": has_any_element("condition") & ~has_any_element("data"),
            "trd-3": ((trigger_type == "named-event") & ~has_any_element("name"))
            | ((trigger_type == "periodic") & ~has_timing)
            | (trigger_type.startswith("data-") & ~has_any_element("data")),
        },
    }
    quantity_rules = dict.fromkeys(
        QUANTITY_TYPES, {"qty-3": has_any_element("code") & ~has_any_element("system")}
    )
    return {
        fhir_type: quantity_rules.get(fhir_type, {}) | type_rules.get(fhir_type, {})
        for fhir_type in type_rules | quantity_rules
    }


def _violated_rule_names(violations: dict[str, Column]) -> Column:
    return array(*(when(condition, rule) for rule, condition in violations.items()))


def violated_invariants() -> Column:
    """Return the IDs of the invariants violated by a row's `object` of type `owner`.

    The array contains a null for each invariant that is not violated. The row's `local` struct
    holds the IDs of the document's contained resources (`ids`) and the IDs it references (`cited`).
    """
    owner = col("owner")
    type_violations = when(owner.isNull(), array())
    for fhir_type, violations in _invariants_by_type().items():
        type_violations = type_violations.when(
            owner == fhir_type, _violated_rule_names(violations)
        )
    has_only_id = (map_keys("object") == lit(["id"])) & (owner != "Element")
    general_violations = when(
        owner.isin(*RESOURCE_TYPES),
        _violated_rule_names(_contained_resource_invariants()),
    ).otherwise(_violated_rule_names({"ele-1": has_only_id}))
    return concat(type_violations.otherwise(array()), general_violations)
