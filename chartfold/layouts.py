"""Schemas for the input tables and the published document."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PATIENTS = "patients"
REGISTER = "identifiants_ipp"
ADDRESSES = "adresses"
ANSWERS = "opposition_recherche"

# Column names of the four extracts, in source system order.
EXTRACT_COLUMNS = {
    PATIENTS: (
        "ipp",
        "nom_naissance",
        "nom_usuel",
        "prenoms",
        "date_naissance",
        "sexe",
        "date_deces",
        "date_fin_validite",
    ),
    REGISTER: ("ipp", "statut", "ipp_principal", "date_modification"),
    ADDRESSES: (
        "ipp",
        "ligne_adresse",
        "code_postal",
        "ville",
        "pays",
        "type_adresse",
        "date_debut",
        "date_fin",
    ),
    ANSWERS: ("ipp", "opposition", "date_recueil"),
}

_TEXT = StringType()


def date_columns(extract: str) -> list[str]:
    """Return the names of the extract's columns that contain date strings."""
    return [name for name in EXTRACT_COLUMNS[extract] if name.startswith("date_")]


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _text_fields(extract: str) -> dict[str, DataType]:
    return dict.fromkeys(EXTRACT_COLUMNS[extract], _TEXT)


TABLE_SCHEMAS = {
    **{extract: _struct(**_text_fields(extract)) for extract in EXTRACT_COLUMNS},
    "extract_files": _struct(
        file_id=LongType(),
        extract_name=_TEXT,
        received_at=TimestampNTZType(),
        csv_text=_TEXT,
    ),
    "patient_updates": _struct(
        update_id=LongType(),
        changed_at=TimestampNTZType(),
        sent_at=TimestampNTZType(),
        site=_TEXT,
        change_type=_TEXT,
        **_text_fields(PATIENTS),
    ),
    "partner_documents": _struct(
        line_id=LongType(),
        partner=_TEXT,
        received_at=TimestampNTZType(),
        json_text=_TEXT,
    ),
    "reviewed_pairs": _struct(
        pair_id=LongType(), ipp_a=_TEXT, ipp_b=_TEXT, same_person=BooleanType()
    ),
    "postal_directory": _struct(code_postal=_TEXT, ville=_TEXT),
}

DOCUMENT_SCHEMA = _struct(
    resourceType=_TEXT,
    id=_TEXT,
    identifier=ArrayType(_struct(system=_TEXT, value=_TEXT)),
    active=BooleanType(),
    name=ArrayType(_struct(use=_TEXT, family=_TEXT, given=ArrayType(_TEXT))),
    gender=_TEXT,
    birthDate=_TEXT,
    deceasedDateTime=_TEXT,
    address=ArrayType(
        _struct(
            use=_TEXT,
            line=ArrayType(_TEXT),
            city=_TEXT,
            postalCode=_TEXT,
            country=_TEXT,
            period=_struct(start=_TEXT, end=_TEXT),
        )
    ),
    extension=ArrayType(_struct(url=_TEXT, valueBoolean=BooleanType())),
)

PUBLISHED_SCHEMA = _struct(
    canonical_ipp=_TEXT, patient=DOCUMENT_SCHEMA, patient_json=_TEXT
)
