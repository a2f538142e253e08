"""Features and labels for predicting administrative gender from given names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    col,
    concat,
    exists,
    isnotnull,
    lit,
    right,
    transform,
)

from chartfold.functions.codes import nullify_unknown_gender
from chartfold.functions.text import folded

# A fixed number of hash buckets keeps the model size independent of the number of names.
NUM_FEATURES = 1 << 16

_SUFFIX_LENGTHS = (1, 2, 3, 4)


def is_female() -> Column:
    """Return whether the recorded gender is female, or null if it is unknown."""
    return nullify_unknown_gender("gender") == "female"


def with_name_features(patients: DataFrame) -> DataFrame:
    """Extract name features into `clues` for patients who have a given name.

    The features are the first given name and the suffixes of all given names. Suffixes
    generalise to unseen names.
    """
    names = col("names")
    first_name = names[0]
    features = concat(
        array(
            first_name,
            *(concat(lit("-"), right(first_name, lit(n))) for n in _SUFFIX_LENGTHS)
        ),
        transform(names, lambda name: concat(lit("any -"), right(name, lit(3)))),
    )
    return (
        patients.filter(exists("given_names", isnotnull))
        .withColumn("names", transform(array_compact("given_names"), folded))
        .select(
            "canonical_ipp",
            "gender",
            array_sort(array_distinct(features)).alias("clues"),
        )
    )
