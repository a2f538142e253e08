"""Test validation against the FHIR definition. All invalid documents are synthetic."""

import json
import random
from collections import defaultdict

import pytest

from chartfold.plans.quality import fhir_patient
from chartfold.plans.quality.conformance import prefilter_documents, find_violations
from chartfold.plans.quality.jobs import validate_fhir_conformance
from tests.support import collect_dicts, make_df, run_reference_sql, collect_tuples


def make_patient(**elements):
    return json.dumps({"resourceType": "Patient", **elements}, separators=(",", ":"))


def make_nested_extension(depth, innermost):
    inner = make_nested_extension(depth - 1, innermost) if depth > 1 else innermost
    return {"url": "urn:x", "extension": [inner]}


def patient_with_address_period(start, end):
    return make_patient(address=[{"period": {"start": start, "end": end}}])


def patient_with_contained(**resource):
    return make_patient(
        contained=[{"id": "c", **resource}], generalPractitioner=[{"reference": "#c"}]
    )


def patient_with_extension(**value):
    return make_patient(extension=[{"url": "urn:x", **value}])


FULL_PATIENT = make_patient(
    id="a-1.B",
    meta={"lastUpdated": "2026-01-01T10:00:00.5+01:00", "tag": [{"code": "a b"}]},
    text={"status": "generated", "div": "<div>Ana</div>"},
    contained=[
        {"resourceType": "Organization", "id": "o", "name": "Nord"},
        {"resourceType": "RelatedPerson", "patient": {"reference": "#"}},
    ],
    managingOrganization={"reference": "#o"},
    identifier=[
        {"use": "old", "value": "1", "assigner": {"identifier": {"value": "2"}}}
    ],
    name=[
        {
            "given": ["Ana", "Lo", None],
            "_given": [
                None,
                {"id": "g"},
                {"extension": [{"url": "urn:x", "valueCode": "masked"}]},
            ],
        }
    ],
    telecom=[{"system": "phone", "value": "0", "rank": 1}],
    birthDate="1980-02",
    _birthDate={"extension": [{"url": "urn:x", "valueDecimal": 1.5}]},
    deceasedBoolean=False,
    multipleBirthInteger=2,
    contact=[{"name": {"text": "Bo"}}],
    link=[{"other": {"reference": "Patient/2"}, "type": "seealso"}],
)

# Maps each JSON text to its expected violations, as (path relative to `Patient`, rule) pairs.
CASES = {
    make_patient(): [],
    FULL_PATIENT: [],
    patient_with_address_period("2020-02-29", "2020-02-29"): [],
    patient_with_address_period("2020-05-02", "2020-05"): [],
    patient_with_address_period(
        "2020-01-01T10:00:00+05:00", "2020-01-01T06:00:00Z"
    ): [],
    patient_with_address_period("2020-01-01T10:00:00Z", "2020-01-01T11:00:00+05:00"): [
        (".address[0].period", "per-1")
    ],
    patient_with_address_period("2020-05-02", "2020-05-01"): [
        (".address[0].period", "per-1")
    ],
    patient_with_address_period("2021", "2020-12-31"): [
        (".address[0].period", "per-1")
    ],
    **dict.fromkeys(
        ["", "[]", "7", make_patient()[:-1], make_patient() + "}"],
        [("", "not_an_object")],
    ),
    "{}": [("", "empty_element"), (".resourceType", "missing_element")],
    make_patient(resourceType="Encounter"): [(".resourceType", "bad_code")],
    make_patient(nickname={"a": 1}): [(".nickname", "unknown_element")],
    make_patient(id="1 2", gender="M"): [
        (".id", "bad_format"),
        (".gender", "bad_code"),
    ],
    make_patient(id="1" * 65): [(".id", "bad_format")],
    make_patient(id=12, active="true"): [
        (".id", "wrong_type"),
        (".active", "wrong_type"),
    ],
    make_patient(gender={"a": 1}, name=["Ana"]): [
        (".gender", "wrong_type"),
        (".name[0]", "wrong_type"),
    ],
    make_patient(birthDate="2021-02-29"): [(".birthDate", "bad_format")],
    make_patient(birthDate="2021-04-31"): [(".birthDate", "bad_format")],
    make_patient(birthDate="01/02/2020"): [(".birthDate", "bad_format")],
    make_patient(multipleBirthInteger=1.5): [(".multipleBirthInteger", "bad_format")],
    make_patient(name={"family": "A"}): [(".name", "cardinality")],
    make_patient(gender=["male"]): [(".gender", "cardinality")],
    make_patient(name=[], gender=None): [
        (".name", "empty_element"),
        (".gender", "empty_element"),
    ],
    make_patient(name=[{"given": []}]): [(".name[0].given", "empty_element")],
    make_patient(name=[{"given": ["A", None]}]): [
        (".name[0].given[1]", "empty_element")
    ],
    make_patient(name=[{"family": " "}]): [(".name[0].family", "bad_format")],
    make_patient(address=[{"city": "Orbe"}, {"period": {}}]): [
        (".address[1].period", "empty_element")
    ],
    make_patient(deceasedBoolean=True, deceasedDateTime="2020"): [
        (".deceased[x]", "several_choices")
    ],
    make_patient(extension=[{"url": "urn:x"}]): [(".extension[0]", "ext-1")],
    make_patient(extension=[{"valueBoolean": True}]): [
        (".extension[0].url", "missing_element")
    ],
    make_patient(telecom=[{"value": "0", "use": "home"}]): [(".telecom[0]", "cpt-2")],
    make_patient(photo=[{"data": "AAAA"}]): [(".photo[0]", "att-1")],
    make_patient(
        contact=[{"relationship": [{"text": "a"}, {"text": "b"}], "gender": "x"}]
    ): [
        (".contact[0]", "pat-1"),
        (".contact[0].gender", "bad_code"),
    ],
    make_patient(
        gender="x",
        extension=[make_nested_extension(4, {"url": "urn:x", "valueDate": "x"})],
    ): [
        (".gender", "bad_code"),
        (".extension[0]" * 5 + ".valueDate", "bad_format"),
    ],
    patient_with_contained(
        resourceType="Patient", gender="x", contained=[{"resourceType": "Patient"}]
    ): [
        (".contained[0]", "dom-2"),
        (".contained[0].gender", "bad_code"),
        (".contained[0].contained[0]", "dom-3"),
    ],
    patient_with_contained(
        resourceType="Practitioner",
        meta={"versionId": "1", "security": [{"code": "R"}]},
    ): [
        (".contained[0]", "dom-4"),
        (".contained[0]", "dom-5"),
    ],
    patient_with_contained(
        resourceType="Organization", anything=[1], address=[{"use": "home"}]
    ): [
        (".contained[0]", "org-1"),
        (".contained[0]", "org-2"),
        (".contained[0].anything", "unknown_element"),
    ],
    patient_with_contained(resourceType="Device", serialNumber="1", language=1): [
        (".contained[0]", "unexpected_resource"),
        (".contained[0].language", "wrong_type"),
    ],
    make_patient(contained=[{}]): [
        (".contained[0]", "empty_element"),
        (".contained[0]", "dom-3"),
        (".contained[0].resourceType", "missing_element"),
    ],
    patient_with_extension(valueQuantity={"value": "abc", "bogus": 1}): [
        (".extension[0].valueQuantity.value", "wrong_type"),
        (".extension[0].valueQuantity.bogus", "unknown_element"),
    ],
    patient_with_extension(valueAge={"value": -1, "code": "a"}): [
        (".extension[0].valueAge", "age-1"),
        (".extension[0].valueAge", "qty-3"),
    ],
    patient_with_extension(
        valueRange={"low": {"value": 10, "comparator": "<"}, "high": {"value": 9.5}}
    ): [
        (".extension[0].valueRange", "rng-2"),
        (".extension[0].valueRange.low", "sqty-1"),
    ],
    patient_with_extension(
        valueDosage={"timing": {"repeat": {"period": 1, "offset": 5, "when": ["CM"]}}}
    ): [
        (".extension[0].valueDosage.timing.repeat", "tim-2"),
        (".extension[0].valueDosage.timing.repeat", "tim-9"),
    ],
    patient_with_extension(valueUsageContext={"code": {"code": "age"}}): [
        (".extension[0].valueUsageContext.value[x]", "missing_element")
    ],
    make_patient(text={"status": "empty", "div": "<div> <p/></div>"}): [
        (".text", "txt-2")
    ],
    make_patient(text={"status": "empty", "div": "<div><script>a</script></div>"}): [
        (".text", "txt-1")
    ],
    make_patient(name=[{"id": "x"}]): [(".name[0]", "ele-1")],
    make_patient(name=[{"given": [None], "_given": [{"id": "x"}]}]): [
        (".name[0]._given[0]", "ele-1")
    ],
    make_patient(_gender={"id": "x"}): [("._gender", "ele-1")],
    make_patient(managingOrganization={"reference": "#nope"}): [
        (".managingOrganization", "ref-1")
    ],
    make_patient(multipleBirthInteger=99999999999): [
        (".multipleBirthInteger", "bad_format")
    ],
    make_patient(multipleBirthInteger=2.0): [(".multipleBirthInteger", "bad_format")],
    make_patient(_resourceType={"id": "x"}): [("._resourceType", "unknown_element")],
    make_patient(gender="x", id="1 2")[:-1]
    + ', "gender" : "male"}': [
        (".gender", "repeated_key"),
        (".gender", "bad_code"),
        (".id", "bad_format"),
    ],
    FULL_PATIENT.replace('"name":"Nord"', r'"name":"a\":","name":"Nord"'): [
        (".contained[0].name", "repeated_key")
    ],
}


@pytest.fixture(scope="module")
def findings(spark):
    docs_df = make_df(
        spark, [(text, text) for text in CASES], "label string, json_text string"
    )
    violations_by_text = defaultdict(list)
    for text, path, rule in collect_tuples(
        find_violations(prefilter_documents(docs_df))
    ):
        violations_by_text[text].append((path.removeprefix("Patient"), rule))
    return violations_by_text


@pytest.mark.parametrize("text", CASES, ids=range(len(CASES)))
def test_each_violation_is_reported_once(findings, text):
    assert sorted(findings[text]) == sorted(CASES[text])


def test_all_referenced_fhir_types_are_defined():
    referenced_types = {entry.fhir_type for entry in fhir_patient.iter_properties()}
    assert (
        referenced_types
        <= fhir_patient.PRIMITIVE_TYPES.keys() | fhir_patient.COMPLEX_TYPES.keys()
    )


def test_violations_match_reference_sql_checks(spark, tables_dir):
    violations = collect_dicts(validate_fhir_conformance(spark, tables_dir))
    issues = run_reference_sql("validate_patient_documents", tables_dir)
    published_violations = [row for row in violations if row["origin"] == "published"]
    for issue, element, rule in [
        ("reversed_period", ".period", "per-1"),
        ("empty_period", ".period", "empty_element"),
        ("empty_given", ".given", "empty_element"),
    ]:
        expected = {row["canonical_ipp"] for row in issues if row["issue"] == issue}
        matches = [
            row
            for row in published_violations
            if element in row["path"] and row["rule"] == rule
        ]
        assert {row["document"] for row in matches} == expected != set()
    lines = run_reference_sql("read_partner_documents", tables_dir)
    unreadable_ids = {
        str(row["line_id"]) for row in lines if row["status"] == "unreadable"
    }
    assert {
        row["document"] for row in violations if row["rule"] == "not_an_object"
    } == unreadable_ids
