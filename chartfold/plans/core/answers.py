"""Research opt-out answers: true if the patient objects to research use, false if they do not."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull

from chartfold.functions.codes import OPPOSITION
from chartfold.functions.dates import parsed_date
from chartfold.functions.ranking import Ranking, latest, prefer
from chartfold.functions.text import trimmed

ANSWER_FIELDS = ("research_opposition", "collection_date")


@cache
def clean_fields() -> tuple[Column, ...]:
    """Return the `ANSWER_FIELDS` expressions for a raw row. Blank or unrecognised flags become null."""
    return (
        OPPOSITION.decode("opposition").alias("research_opposition"),
        parsed_date("date_recueil").alias("collection_date"),
    )


def clean_answers(rows: DataFrame) -> DataFrame:
    """Clean raw answers, returning the trimmed `ipp` and the `ANSWER_FIELDS`."""
    return rows.select(trimmed("ipp").alias("ipp"), *clean_fields())


def answer_ranking() -> Ranking:
    """Rank the latest non-null answer first, breaking same-day ties in favour of the opt-out."""
    return [
        prefer(isnotnull("research_opposition")),
        latest("collection_date"),
        prefer("research_opposition"),
    ]
