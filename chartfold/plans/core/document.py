"""Building, serialising and flattening the FHIR Patient document."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    when,
)

from chartfold.functions import ColumnOrName, as_column
from chartfold.functions.dates import iso_text, is_valid_on
from chartfold.functions.json_text import compact_json
from chartfold.settings import Settings


def _element(**fields: ColumnOrName) -> Column:
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def find_entry(entries: ColumnOrName, field: str, value: str) -> Column:
    """Return the first array entry whose `field` equals `value`, or null if there is none."""
    return get(F.filter(entries, lambda entry: entry[field] == value), 0)


@cache
def address_element() -> Column:
    """Build an entry of the document's `address` array from a cleaned address row."""
    return _element(
        use="address_use",
        line=array("line"),
        city="city",
        postalCode="postal_code",
        country="country",
        period=_element(start=iso_text("period_start"), end=iso_text("period_end")),
    )


def _name_elements() -> Column:
    """Return the official name, plus the usual name if both family names are non-null and differ."""
    names = [
        _element(use=lit(use), family=family, given="given_names")
        for use, family in {"official": "family_name", "usual": "usual_name"}.items()
    ]
    name_count = when(col("family_name") != col("usual_name"), 2).otherwise(1)
    return F.slice(array(*names), 1, name_count)


@cache
def patient(settings: Settings) -> Column:
    """Build the Patient struct from a best record, its `address` array and `research_opposition`."""
    opt_out_extension = _element(
        url=lit(settings.opposition_url), valueBoolean="research_opposition"
    )
    identifier = _element(system=lit(settings.identifier_system), value="canonical_ipp")
    return _element(
        resourceType=lit("Patient"),
        id="canonical_ipp",
        identifier=array(identifier),
        active=is_valid_on("validity_end_date", settings.run_date),
        name=_name_elements(),
        gender="gender",
        birthDate=iso_text("birth_date"),
        deceasedDateTime=iso_text("deceased_date"),
        address="address",
        extension=when(isnotnull("research_opposition"), array(opt_out_extension)),
    )


def with_json(documents: DataFrame) -> DataFrame:
    """Add a `patient_json` column containing the `patient` struct serialised as JSON."""
    return documents.withColumn("patient_json", compact_json("patient"))


def flatten(documents: DataFrame) -> DataFrame:
    """Flatten documents, given as one column per top-level field, into one row per address.

    Addresses are numbered from 1. A document with no addresses yields one row with `address_no` 0.
    """
    persons = documents.select(
        col("id").alias("canonical_ipp"),
        "active",
        "gender",
        col("birthDate").cast("date").alias("birth_date"),
        find_entry("name", "use", "official")["family"].alias("family_name"),
        find_entry("name", "use", "usual")["family"].alias("usual_name"),
        get("extension", 0)["valueBoolean"].alias("research_opposition"),
        "address",
    )
    person_columns = persons.columns[1:-1]
    return persons.select(
        "*", posexplode_outer("address").alias("index", "entry")
    ).select(
        "canonical_ipp",
        coalesce(col("index") + 1, lit(0)).alias("address_no"),
        *person_columns,
        col("entry.use").alias("address_use"),
        get("entry.line", 0).alias("line"),
        "entry.city",
        col("entry.postalCode").alias("postal_code"),
        col("entry.period.start").cast("date").alias("period_start"),
        col("entry.period.end").cast("date").alias("period_end"),
    )
