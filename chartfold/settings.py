"""Hospital-specific and run-specific configuration."""

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. The same settings and input always produce the same output.

    Attributes:
        run_date: the as-of date for evaluating validity, ages and current addresses.
        identifier_system: the identifier system URI for the hospital's record numbers.
        opposition_url: the URI of the research opposition extension.
        home_country: the country covered by the postal directory, in title case.
        unknown_birth_date: the placeholder that clerks enter for an unknown birth date.
        catch_all_number: the shared record number used for unidentified patients.
        study_prefix: the prefix added to a record number before it is hashed into a pseudonym.
        sample_size: the number of documents in the published sample.
    """

    run_date: date = field(default_factory=date.today)
    identifier_system: str = "https://hospital.example/identifiers/ipp"
    opposition_url: str = (
        "https://hospital.example/fhir/StructureDefinition/research-opposition"
    )
    home_country: str = "Valdorie"
    unknown_birth_date: date = date(1900, 1, 1)
    catch_all_number: str = "99999999999"
    study_prefix: str = "study-1:"
    sample_size: int = 5


# Jobs that read a folder of tables default to that snapshot's extraction date.
SNAPSHOT_SETTINGS = Settings(run_date=date(2026, 1, 1))
