"""HL7 FHIR R4 definitions for Patient, the resources it can reference, and all data types."""

from collections.abc import Iterator
from typing import NamedTuple

YEAR = "(?!0000)[0-9]{4}"
MONTH = "(0[1-9]|1[0-2])"
DAY = "(0[1-9]|[12][0-9]|3[01])"
_TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?"
_ZONE = "(Z|[+-]((0[0-9]|1[0-3]):[0-5][0-9]|14:00))"

# Maps each primitive type to its JSON type and the regex its value must match.
PRIMITIVE_TYPES = {
    "string": ("string", r"(?s)\s*+\S.*"),
    "code": ("string", r"\S++(\s\S++)*+"),
    "dateTime": ("string", f"{YEAR}(-{MONTH}(-{DAY}(T{_TIME}{_ZONE})?)?)?"),
    "date": ("string", f"{YEAR}(-{MONTH}(-{DAY})?)?"),
    "instant": ("string", f"{YEAR}-{MONTH}-{DAY}T{_TIME}{_ZONE}"),
    "time": ("string", _TIME),
    "id": ("string", "[A-Za-z0-9.-]{1,64}"),
    "uri": ("string", r"\S+"),
    "url": ("string", r"\S+"),
    "canonical": ("string", r"\S+"),
    "oid": ("string", r"urn:oid:[0-2](\.(0|[1-9][0-9]*))+"),
    "uuid": ("string", "urn:uuid:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
    "markdown": ("string", "(?s).+"),
    "base64Binary": ("string", r"(\s*+[0-9a-zA-Z+/=]{4})++\s*"),
    "xhtml": ("string", "(?s)<div.*>"),
    "boolean": ("boolean", "true|false"),
    "integer": ("number", "-?(0|[1-9][0-9]*)"),
    "unsignedInt": ("number", "0|[1-9][0-9]*"),
    "positiveInt": ("number", "[1-9][0-9]*"),
    "decimal": ("number", ".+"),
}

# These must also fit in a signed 32-bit integer.
INTEGER_TYPES = ("integer", "unsignedInt", "positiveInt")

# Value sets for coded elements with a required binding.
VALUE_SETS = {
    "patient-resource": ("Patient",),
    "administrative-gender": ("male", "female", "other", "unknown"),
    "identifier-use": ("usual", "official", "temp", "secondary", "old"),
    "name-use": ("usual", "official", "temp", "nickname", "anonymous", "old", "maiden"),
    "contact-point-system": ("phone", "fax", "email", "pager", "url", "sms", "other"),
    "contact-point-use": ("home", "work", "temp", "old", "mobile"),
    "address-use": ("home", "work", "temp", "old", "billing"),
    "address-type": ("postal", "physical", "both"),
    "link-type": ("replaced-by", "replaces", "refer", "seealso"),
    "narrative-status": ("generated", "extensions", "additional", "empty"),
    "quantity-comparator": ("<", "<=", ">=", ">"),
    "units-of-time": ("s", "min", "h", "d", "wk", "mo", "a"),
    "days-of-week": ("mon", "tue", "wed", "thu", "fri", "sat", "sun"),
    "event-timing": tuple(
        """MORN MORN.early MORN.late NOON AFT AFT.early AFT.late EVE EVE.early EVE.late NIGHT PHS
        HS WAKE C CM CD CV AC ACM ACD ACV PC PCM PCD PCV""".split()
    ),
    "contributor-type": ("author", "editor", "reviewer", "endorser"),
    "sort-direction": ("ascending", "descending"),
    "operation-parameter-use": ("in", "out"),
    "related-artifact-type": tuple(
        """documentation justification citation predecessor successor derived-from depends-on
        composed-of""".split()
    ),
    "trigger-type": tuple(
        """named-event periodic data-changed data-added data-modified data-removed data-accessed
        data-access-ended""".split()
    ),
}

_COMMON_RESOURCE_ELEMENTS = {
    "resourceType": "code",
    "id": "id",
    "meta": "Meta",
    "implicitRules": "uri",
    "language": "code",
    "text": "Narrative",
    "contained": ["Resource"],
    "modifierExtension": ["Extension"],
}

_COMMON_PERSON_ELEMENTS = {
    **_COMMON_RESOURCE_ELEMENTS,
    "identifier": ["Identifier"],
    "active": "boolean",
    "name": ["HumanName"],
    "telecom": ["ContactPoint"],
    "gender": "administrative-gender",
    "birthDate": "date",
    "address": ["Address"],
    "photo": ["Attachment"],
}

# `Resource` is the fallback for a contained resource of any other type.
RESOURCE_TYPES = (
    "Patient",
    "Organization",
    "Practitioner",
    "PractitionerRole",
    "RelatedPerson",
    "Resource",
)
QUANTITY_TYPES = ("Quantity", "SimpleQuantity", "Age", "Count", "Distance", "Duration")

# The elements of each complex type. A list marks a repeating element, and a tuple a choice type.
COMPLEX_TYPES = {
    "Resource": _COMMON_RESOURCE_ELEMENTS,
    "Patient": {
        **_COMMON_PERSON_ELEMENTS,
        "resourceType": "patient-resource",
        "deceased": ("boolean", "dateTime"),
        "maritalStatus": "CodeableConcept",
        "multipleBirth": ("boolean", "integer"),
        "contact": ["PatientContact"],
        "communication": ["PatientCommunication"],
        "generalPractitioner": ["Reference"],
        "managingOrganization": "Reference",
        "link": ["PatientLink"],
    },
    "PatientContact": {
        "modifierExtension": ["Extension"],
        "relationship": ["CodeableConcept"],
        "name": "HumanName",
        "telecom": ["ContactPoint"],
        "address": "Address",
        "gender": "administrative-gender",
        "organization": "Reference",
        "period": "Period",
    },
    "PatientCommunication": {
        "modifierExtension": ["Extension"],
        "language": "CodeableConcept",
        "preferred": "boolean",
    },
    "PatientLink": {
        "modifierExtension": ["Extension"],
        "other": "Reference",
        "type": "link-type",
    },
    "Organization": {
        **_COMMON_RESOURCE_ELEMENTS,
        "identifier": ["Identifier"],
        "active": "boolean",
        "type": ["CodeableConcept"],
        "name": "string",
        "alias": ["string"],
        "telecom": ["ContactPoint"],
        "address": ["Address"],
        "partOf": "Reference",
        "contact": ["OrganizationContact"],
        "endpoint": ["Reference"],
    },
    "OrganizationContact": {
        "modifierExtension": ["Extension"],
        "purpose": "CodeableConcept",
        "name": "HumanName",
        "telecom": ["ContactPoint"],
        "address": "Address",
    },
    "Practitioner": {
        **_COMMON_PERSON_ELEMENTS,
        "qualification": ["Qualification"],
        "communication": ["CodeableConcept"],
    },
    "Qualification": {
        "modifierExtension": ["Extension"],
        "identifier": ["Identifier"],
        "code": "CodeableConcept",
        "period": "Period",
        "issuer": "Reference",
    },
    "PractitionerRole": {
        **_COMMON_RESOURCE_ELEMENTS,
        "identifier": ["Identifier"],
        "active": "boolean",
        "period": "Period",
        "practitioner": "Reference",
        "organization": "Reference",
        "code": ["CodeableConcept"],
        "specialty": ["CodeableConcept"],
        "location": ["Reference"],
        "healthcareService": ["Reference"],
        "telecom": ["ContactPoint"],
        "availableTime": ["AvailableTime"],
        "notAvailable": ["NotAvailable"],
        "availabilityExceptions": "string",
        "endpoint": ["Reference"],
    },
    "AvailableTime": {
        "modifierExtension": ["Extension"],
        "daysOfWeek": ["days-of-week"],
        "allDay": "boolean",
        "availableStartTime": "time",
        "availableEndTime": "time",
    },
    "NotAvailable": {
        "modifierExtension": ["Extension"],
        "description": "string",
        "during": "Period",
    },
    "RelatedPerson": {
        **_COMMON_PERSON_ELEMENTS,
        "patient": "Reference",
        "relationship": ["CodeableConcept"],
        "period": "Period",
        "communication": ["PatientCommunication"],
    },
    "Identifier": {
        "use": "identifier-use",
        "type": "CodeableConcept",
        "system": "uri",
        "value": "string",
        "period": "Period",
        "assigner": "Reference",
    },
    "HumanName": {
        "use": "name-use",
        "text": "string",
        "family": "string",
        "given": ["string"],
        "prefix": ["string"],
        "suffix": ["string"],
        "period": "Period",
    },
    "ContactPoint": {
        "system": "contact-point-system",
        "value": "string",
        "use": "contact-point-use",
        "rank": "positiveInt",
        "period": "Period",
    },
    "Address": {
        "use": "address-use",
        "type": "address-type",
        "text": "string",
        "line": ["string"],
        "city": "string",
        "district": "string",
        "state": "string",
        "postalCode": "string",
        "country": "string",
        "period": "Period",
    },
    "Attachment": {
        "contentType": "code",
        "language": "code",
        "data": "base64Binary",
        "url": "url",
        "size": "unsignedInt",
        "hash": "base64Binary",
        "title": "string",
        "creation": "dateTime",
    },
    "CodeableConcept": {"coding": ["Coding"], "text": "string"},
    "Coding": {
        "system": "uri",
        "version": "string",
        "code": "code",
        "display": "string",
        "userSelected": "boolean",
    },
    "Period": {"start": "dateTime", "end": "dateTime"},
    "Reference": {
        "reference": "string",
        "type": "uri",
        "identifier": "Identifier",
        "display": "string",
    },
    "Meta": {
        "versionId": "id",
        "lastUpdated": "instant",
        "source": "uri",
        "profile": ["canonical"],
        "security": ["Coding"],
        "tag": ["Coding"],
    },
    "Narrative": {"status": "narrative-status", "div": "xhtml"},
    **dict.fromkeys(
        QUANTITY_TYPES,
        {
            "value": "decimal",
            "comparator": "quantity-comparator",
            "unit": "string",
            "system": "uri",
            "code": "code",
        },
    ),
    "Money": {"value": "decimal", "currency": "code"},
    "Range": {"low": "SimpleQuantity", "high": "SimpleQuantity"},
    "Ratio": {"numerator": "Quantity", "denominator": "Quantity"},
    "Annotation": {
        "author": ("Reference", "string"),
        "time": "dateTime",
        "text": "markdown",
    },
    "SampledData": {
        "origin": "SimpleQuantity",
        "period": "decimal",
        "factor": "decimal",
        "lowerLimit": "decimal",
        "upperLimit": "decimal",
        "dimensions": "positiveInt",
        "data": "string",
    },
    "Signature": {
        "type": ["Coding"],
        "when": "instant",
        "who": "Reference",
        "onBehalfOf": "Reference",
        "targetFormat": "code",
        "sigFormat": "code",
        "data": "base64Binary",
    },
    "Timing": {
        "modifierExtension": ["Extension"],
        "event": ["dateTime"],
        "repeat": "TimingRepeat",
        "code": "CodeableConcept",
    },
    "TimingRepeat": {
        "bounds": ("Duration", "Range", "Period"),
        "count": "positiveInt",
        "countMax": "positiveInt",
        "duration": "decimal",
        "durationMax": "decimal",
        "durationUnit": "units-of-time",
        "frequency": "positiveInt",
        "frequencyMax": "positiveInt",
        "period": "decimal",
        "periodMax": "decimal",
        "periodUnit": "units-of-time",
        "dayOfWeek": ["days-of-week"],
        "timeOfDay": ["time"],
        "when": ["event-timing"],
        "offset": "unsignedInt",
    },
    "ContactDetail": {"name": "string", "telecom": ["ContactPoint"]},
    "Contributor": {
        "type": "contributor-type",
        "name": "string",
        "contact": ["ContactDetail"],
    },
    "DataRequirement": {
        "type": "code",
        "profile": ["canonical"],
        "subject": ("CodeableConcept", "Reference"),
        "mustSupport": ["string"],
        "codeFilter": ["CodeFilter"],
        "dateFilter": ["DateFilter"],
        "limit": "positiveInt",
        "sort": ["Sort"],
    },
    "CodeFilter": {
        "path": "string",
        "searchParam": "string",
        "valueSet": "canonical",
        "code": ["Coding"],
    },
    "DateFilter": {
        "path": "string",
        "searchParam": "string",
        "value": ("dateTime", "Period", "Duration"),
    },
    "Sort": {"path": "string", "direction": "sort-direction"},
    "Expression": {
        "description": "string",
        "name": "id",
        "language": "code",
        "expression": "string",
        "reference": "uri",
    },
    "ParameterDefinition": {
        "name": "code",
        "use": "operation-parameter-use",
        "min": "integer",
        "max": "string",
        "documentation": "string",
        "type": "code",
        "profile": "canonical",
    },
    "RelatedArtifact": {
        "type": "related-artifact-type",
        "label": "string",
        "display": "string",
        "citation": "markdown",
        "url": "url",
        "document": "Attachment",
        "resource": "canonical",
    },
    "TriggerDefinition": {
        "type": "trigger-type",
        "name": "string",
        "timing": ("Timing", "Reference", "date", "dateTime"),
        "data": ["DataRequirement"],
        "condition": "Expression",
    },
    "UsageContext": {
        "code": "Coding",
        "value": ("CodeableConcept", "Quantity", "Range", "Reference"),
    },
    "Dosage": {
        "modifierExtension": ["Extension"],
        "sequence": "integer",
        "text": "string",
        "additionalInstruction": ["CodeableConcept"],
        "patientInstruction": "string",
        "timing": "Timing",
        "asNeeded": ("boolean", "CodeableConcept"),
        "site": "CodeableConcept",
        "route": "CodeableConcept",
        "method": "CodeableConcept",
        "doseAndRate": ["DoseAndRate"],
        "maxDosePerPeriod": "Ratio",
        "maxDosePerAdministration": "SimpleQuantity",
        "maxDosePerLifetime": "SimpleQuantity",
    },
    "DoseAndRate": {
        "type": "CodeableConcept",
        "dose": ("Range", "SimpleQuantity"),
        "rate": ("Ratio", "Range", "SimpleQuantity"),
    },
    "Extension": {
        "url": "uri",
        "value": (
            *(name for name in PRIMITIVE_TYPES if name != "xhtml"),
            *"""Address Age Annotation Attachment CodeableConcept Coding ContactPoint Count Distance
            Duration HumanName Identifier Money Period Quantity Range Ratio Reference SampledData
            Signature Timing ContactDetail Contributor DataRequirement Expression
            ParameterDefinition RelatedArtifact TriggerDefinition UsageContext Dosage
            Meta""".split(),
        ),
    },
    # The id and extensions of a primitive with a value (`Element`) or without one (`BareElement`).
    "Element": {},
    "BareElement": {},
}

_COMMON_TYPE_ELEMENTS = {"id": "string", "extension": ["Extension"]}

REQUIRED_ELEMENTS = {
    "Resource": ("resourceType",),
    "Patient": ("resourceType",),
    "PatientCommunication": ("language",),
    "PatientLink": ("other", "type"),
    "Qualification": ("code",),
    "NotAvailable": ("description",),
    "RelatedPerson": ("patient",),
    "Narrative": ("status", "div"),
    "Annotation": ("text",),
    "SampledData": ("origin", "period", "dimensions"),
    "Signature": ("type", "when", "who"),
    "Contributor": ("type", "name"),
    "DataRequirement": ("type",),
    "Sort": ("path", "direction"),
    "Expression": ("language",),
    "ParameterDefinition": ("use", "type"),
    "RelatedArtifact": ("type",),
    "TriggerDefinition": ("type",),
    "UsageContext": ("code", "value[x]"),
    "Extension": ("url",),
}


class Property(NamedTuple):
    """The schema of one key in a JSON object of type `owner`."""

    owner: str
    key: str
    repeats: bool
    json_kind: str
    fhir_type: str
    codes: tuple[str, ...] | None = None


PROPERTY_SCHEMA = (
    "owner string, key string, repeats boolean, json_kind string, fhir_type string, "
    "codes array<string>"
)


def _iter_element_properties(
    owner: str, key: str, fhir_type: str, repeats: bool
) -> Iterator[Property]:
    codes = VALUE_SETS.get(fhir_type)
    fhir_type = "code" if codes else fhir_type
    if fhir_type in PRIMITIVE_TYPES:
        yield Property(
            owner, key, repeats, PRIMITIVE_TYPES[fhir_type][0], fhir_type, codes
        )
        # A primitive's id and extensions are stored under an underscore-prefixed companion key.
        if _allows_extensions(owner, key):
            yield Property(owner, f"_{key}", repeats, "object", "Element")
    else:
        yield Property(owner, key, repeats, "object", fhir_type)


def _allows_extensions(owner: str, key: str) -> bool:
    if key == "id":
        return owner in RESOURCE_TYPES
    return key not in ("resourceType", "div") and (owner, key) != ("Extension", "url")


def iter_properties() -> Iterator[Property]:
    """Yield a `Property` for every allowed key of every complex type."""
    for owner, elements in COMPLEX_TYPES.items():
        for name, types in (_COMMON_TYPE_ELEMENTS | elements).items():
            if isinstance(types, tuple):
                for choice in types:
                    key = name + (choice[0].upper() + choice[1:]).removeprefix("Simple")
                    yield from _iter_element_properties(
                        owner, key, choice, repeats=False
                    )
            elif isinstance(types, list):
                yield from _iter_element_properties(owner, name, types[0], repeats=True)
            else:
                yield from _iter_element_properties(owner, name, types, repeats=False)


def choices() -> dict[str, list[str]]:
    """Return the names of each type's choice (`[x]`) elements, omitting types that have none."""
    names_by_owner = {
        owner: [name for name, types in elements.items() if isinstance(types, tuple)]
        for owner, elements in COMPLEX_TYPES.items()
    }
    return {owner: elements for owner, elements in names_by_owner.items() if elements}
