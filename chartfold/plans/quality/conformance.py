"""Validate JSON documents against the FHIR Patient definition.

Documents are traversed one nesting level at a time. A row holds the `members` of an object still to
be expanded, with its `owner` type and `path`, or `findings`, or both; rows with neither are dropped
immediately. Every step is a projection, a generator or a broadcast join with the static definition,
so there is no shuffle.
"""

import json
from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_json,
    get,
    inline,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    posexplode_outer,
    regexp_extract_all,
    schema_of_variant,
    size,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from chartfold.functions.codes import first_matching_rule
from chartfold.functions.json_members import (
    deduplicate_members,
    get_object_members,
    parse_variant,
    plain_key,
    find_duplicate_keys,
)
from chartfold.functions.json_text import is_json
from chartfold.operators.columns import with_columns_evaluated_once
from chartfold.plans.quality import fhir_patient
from chartfold.plans.quality.invariants import (
    violated_invariants,
    count_choice_types,
    has_any_element,
)
from chartfold.plans.quality.screening import passes_fast_validation
from chartfold.sources.tables import create_constant_table
from chartfold.workspace import checkpoint, checkpoint_with_total

# Typical documents are nested three objects deep, so they need only one pass over the data.
_LEVELS_PER_PASS = 3


def prefilter_documents(documents: DataFrame) -> DataFrame:
    """Checkpoint and return the few documents whose `json_text` may contain a violation."""
    screened = with_columns_evaluated_once(
        documents, _cleared=passes_fast_validation("json_text")
    )
    return checkpoint(screened.filter("NOT _cleared").drop("_cleared"))


def find_violations(documents: DataFrame) -> DataFrame:
    """Return one row per violation in `json_text`, with its `path`, `rule` and the other columns.

    The rules are `not_an_object`, `repeated_key`, `unknown_element`, `missing_element`,
    `several_choices`, `cardinality`, `empty_element`, `wrong_type`, `bad_format` and `bad_code`,
    plus the invariants under their FHIR names. A contained resource of a type that a Patient cannot
    reference is reported as `unexpected_resource`, and only the elements common to all resources
    are validated.
    """
    passthrough_cols = [name for name in documents.columns if name != "json_text"]
    definition = create_constant_table(
        documents.sparkSession,
        fhir_patient.iter_properties(),
        fhir_patient.PROPERTY_SCHEMA,
    )
    nodes = _build_root_nodes(documents, passthrough_cols)
    pending = True
    while pending:
        for _ in range(_LEVELS_PER_PASS):
            nodes = _validate_values(
                _explode_values(nodes, definition), [*passthrough_cols, "local"]
            )
        nodes, pending = checkpoint_with_total(nodes, isnotnull("members"))
    return nodes.select(*passthrough_cols, inline(array_compact("findings")))


def _build_root_nodes(documents: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Build one root node per document, with the IDs needed to validate `local` references."""
    root = when(is_json("json_text"), get_object_members(parse_variant("json_text")))
    contained = deduplicate_members(col("members"))["contained"].try_cast(
        "array<variant>"
    )
    local_refs = struct(
        transform(
            contained,
            lambda resource: _get_member_text(get_object_members(resource), "id"),
        ).alias("ids"),
        regexp_extract_all("json_text", lit('"#([^"]++)"')).alias("cited"),
    )
    return (
        with_columns_evaluated_once(documents, members=root)
        .select(
            *passthrough_cols,
            local_refs.alias("local"),
            lit("Patient").alias("owner"),
            "members",
        )
        .withColumn("path", col("owner"))
        .withColumn(
            "findings", array(_finding(when(isnull("members"), "not_an_object")))
        )
    )


def _get_member_text(members: Column, key: str) -> Column:
    return deduplicate_members(members)[key].try_cast("string")


def _finding(rule: Column, element: Column | None = None) -> Column:
    """Build a finding for the row's path or its child `element`, or null if `rule` is null."""
    path = col("path") if element is None else concat_ws(".", "path", element)
    return when(rule.isNotNull(), struct(path.alias("path"), rule.alias("rule")))


def _lookup_by_owner(names_by_owner: Mapping[str, Sequence[str]]) -> Column:
    lookup_map = from_json(lit(json.dumps(names_by_owner)), "map<string,array<string>>")
    return coalesce(lookup_map[col("owner")], array())


@cache
def _with_object_findings() -> Column:
    """Return the row's existing findings plus the object-level violations in its `object`."""

    def is_missing(name: Column) -> Column:
        is_present = arrays_overlap(
            map_keys("object"), array(name, concat(lit("_"), name))
        )
        has_choice = count_choice_types(substring_index(name, "[", 1)) > 0
        return ~when(name.endswith("[x]"), has_choice).otherwise(is_present)

    def to_findings(elements: Column, rule: str) -> Column:
        return transform(elements, lambda element: _finding(lit(rule), element))

    choice_conflicts = F.filter(
        _lookup_by_owner(fhir_patient.choices()),
        lambda name: count_choice_types(name) > 1,
    )
    object_violations = array(
        when(size("object") == 0, "empty_element"),
        when(
            (col("owner") == "Resource") & has_any_element("resourceType"),
            "unexpected_resource",
        ),
    )
    findings = concat(
        "findings",
        transform(
            concat(object_violations, violated_invariants()),
            lambda rule: _finding(rule),
        ),
        to_findings(
            F.filter(_lookup_by_owner(fhir_patient.REQUIRED_ELEMENTS), is_missing),
            "missing_element",
        ),
        to_findings(
            transform(choice_conflicts, lambda n: concat(n, lit("[x]"))),
            "several_choices",
        ),
        to_findings(find_duplicate_keys(col("members")), "repeated_key"),
    )
    return array_compact(when(isnull("members"), col("findings")).otherwise(findings))


def _explode_values(nodes: DataFrame, definition: DataFrame) -> DataFrame:
    """Validate each object and explode it to one row per `value`, joined to its key's definition.

    A key that is unknown or has the wrong cardinality produces a single row with a null value.
    """
    is_array = col("items").isNotNull()
    values = when(col("repeats") == is_array, coalesce("items", array("member")))

    def build_entry(member: Column) -> Column:
        """Pair a member with its companion (`twin`): `_key` holds a primitive's extensions."""
        key = plain_key(member["key"])
        value_key = substr(key, lit(2))
        extension_key = concat(lit("_"), key)
        companion = col("object")[
            when(key.startswith("_"), value_key).otherwise(extension_key)
        ]
        return struct(
            key.alias("key"), member["value"].alias("member"), companion.alias("twin")
        )

    entries = transform(map_entries("members"), build_entry)
    return (
        nodes.withColumn("object", deduplicate_members(col("members")))
        .withColumn("findings", _with_object_findings())
        .select("*", posexplode_outer(entries).alias("key_no", "entry"))
        .select("*", "entry.*")
        .join(broadcast(definition), ["owner", "key"], "left")
        .withColumn("items", col("member").try_cast("array<variant>"))
        .select("*", is_array.alias("listed"), size("items").alias("item_count"))
        .select("*", posexplode_outer(values).alias("index", "value"))
    )


def _has_companion_value() -> Column:
    """Return whether the companion key has a non-null value at this row's position."""
    item = get(col("twin").try_cast("array<variant>"), "index")
    companion = when(col("repeats"), item).otherwise(col("twin"))
    return companion.isNotNull() & ~is_variant_null(companion)


@cache
def _first_violated_rule() -> Column:
    """Return the first rule a row's key or value violates, given the value's `kind` and `text`."""
    key, text, kind, fhir_type = (
        col(name) for name in ("key", "text", "kind", "fhir_type")
    )
    json_kind = first_matching_rule(
        {
            "string": kind == "STRING",
            "boolean": kind == "BOOLEAN",
            "number": kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        },
        default="other",
    )
    matches_pattern = when(isnull(text), True)
    for name, (_, pattern) in fhir_patient.PRIMITIVE_TYPES.items():
        matches_pattern = matches_pattern.when(
            fhir_type == name, text.rlike(rf"\A(?:{pattern})\z")
        )
    is_invalid_date = (
        fhir_type.isin("date", "dateTime", "instant") & text.try_cast("date").isNull()
    )
    is_int32 = (kind == "BIGINT") & text.try_cast("int").isNotNull()
    is_invalid_integer = fhir_type.isin(*fhir_patient.INTEGER_TYPES) & ~is_int32
    # An array of primitives and its extension array are padded with nulls to stay aligned.
    is_paired = _has_companion_value() | key.startswith("_")
    return (
        when(key.isNull() | isnotnull("inner"), None)
        .when(fhir_type.isNull(), when(col("owner") != "Resource", "unknown_element"))
        .when(col("repeats") != col("listed"), "cardinality")
        .when(col("item_count") == 0, "empty_element")
        .when(kind == "VOID", when(~(col("repeats") & is_paired), "empty_element"))
        .when(json_kind != col("json_kind"), "wrong_type")
        .when(~matches_pattern | is_invalid_date | is_invalid_integer, "bad_format")
        .when(~array_contains("codes", text), "bad_code")
    )


def _validate_values(values: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Validate each value against its type, keeping the findings and the objects to expand next."""
    value, is_leaf = col("value"), isnull("inner")
    parsed = values.withColumn(
        "inner", when(col("json_kind") == "object", get_object_members(value))
    ).withColumns(
        {
            "kind": when(is_leaf, schema_of_variant(value)),
            "text": when(is_leaf, value.try_cast("string")),
        }
    )
    # Only an object's first value inherits its findings, to avoid duplicating them.
    inherits_findings = expr(
        "ifnull(key_no, 0) + ifnull(index, 0) = 0 AND size(findings) > 0"
    )
    path_segment = expr(
        "IF(repeats AND index IS NOT NULL, key || '[' || index || ']', key)"
    )
    parent_findings = when(inherits_findings, col("findings")).otherwise(array())
    declared_type = col("fhir_type")
    resource_type = _get_member_text(col("inner"), "resourceType")
    owner = (
        when(
            (declared_type == "Resource")
            & resource_type.isin(*fhir_patient.RESOURCE_TYPES),
            resource_type,
        )
        .when((declared_type == "Element") & ~_has_companion_value(), "BareElement")
        .otherwise(declared_type)
    )
    return (
        with_columns_evaluated_once(parsed, fault=_first_violated_rule())
        .filter(~is_leaf | isnotnull("fault") | inherits_findings)
        .withColumn("path", concat_ws(".", "path", path_segment))
        .select(
            *passthrough_cols,
            owner.alias("owner"),
            "path",
            col("inner").alias("members"),
            concat(parent_findings, array(_finding(col("fault")))).alias("findings"),
        )
    )
