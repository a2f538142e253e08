"""Consolidation pipeline stages, from raw extracts to Patient documents."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from chartfold.layouts import ADDRESSES, ANSWERS, PATIENTS, REGISTER
from chartfold.operators.grouping import (
    collect_by_group,
    pick_first,
    pick_first_by_owner,
)
from chartfold.operators.joins import SparseTable, lookup
from chartfold.plans.core import answers, document, records, register, stays
from chartfold.settings import SNAPSHOT_SETTINGS, Settings
from chartfold.sources.extracts import Extracts
from chartfold.sources.tables import read_extracts

PERSON_KEY = ["canonical_ipp"]

_CLEANERS = {
    PATIENTS: records.clean_records,
    REGISTER: register.clean_entries,
    ADDRESSES: stays.clean_stays,
    ANSWERS: answers.clean_answers,
}


def clean_extracts(raw: Extracts) -> Extracts:
    """Apply row-level cleaning to batch or streaming extracts, without resolving patient IDs."""
    return raw.map(lambda name, df: _CLEANERS[name](df))


class Consolidation:
    """Exposes each stage after cleaning as a lazy DataFrame, so jobs compute only what they use.

    Patient IDs are resolved one level deep using the register extract, unless custom `redirects`
    (one `canonical_ipp` per non-null `ipp`) are given.
    """

    def __init__(
        self, clean: Extracts, settings: Settings, redirects: DataFrame | None = None
    ):
        self.clean = clean
        self.settings = settings
        self._given_redirects = redirects

    @classmethod
    def of_extracts(cls, raw: Extracts, settings: Settings) -> Consolidation:
        """Create a consolidation from raw extracts whose columns are all strings."""
        return cls(clean_extracts(raw), settings)

    @classmethod
    def of_tables(
        cls,
        spark: SparkSession,
        tables_dir: str,
        settings: Settings = SNAPSHOT_SETTINGS,
    ) -> Consolidation:
        """Create a consolidation from the extracts in a directory of Parquet tables."""
        return cls.of_extracts(read_extracts(spark, tables_dir), settings)

    def resolved_by(self, redirects: DataFrame) -> Consolidation:
        """Return a consolidation of the same extracts that uses the given redirects."""
        return Consolidation(self.clean, self.settings, redirects)

    def with_measured_redirects(self) -> Consolidation:
        """Eagerly checkpoint the redirects for reuse and to avoid shuffling the extracts."""
        return _AdaptiveConsolidation(self.clean, self.settings, self.redirects)

    @property
    def register_entries(self) -> DataFrame:
        """All entries in the patient ID register."""
        return self.clean[REGISTER]

    @cached_property
    def redirects(self) -> DataFrame:
        """The mapping from each redirected `ipp` to its `canonical_ipp`."""
        if self._given_redirects is not None:
            return self._given_redirects
        return register.redirects(self.register_entries)

    def _resolved(self, extract_name: str) -> DataFrame:
        return register.with_canonical(self.clean[extract_name], self.redirects)

    @cached_property
    def records(self) -> DataFrame:
        """All identity records with their canonical patient ID."""
        return self._resolved(PATIENTS).select(
            "ipp", *PERSON_KEY, *records.RECORD_FIELDS
        )

    @cached_property
    def best_records(self) -> DataFrame:
        """The best record per person. Records with a null ID are treated as one person."""
        return pick_first(self.records, PERSON_KEY, records.record_ranking())

    @cached_property
    def patients(self) -> DataFrame:
        """The best record per person, excluding null patient IDs."""
        return self.best_records.filter(isnotnull("canonical_ipp"))

    @cached_property
    def patient_numbers(self) -> DataFrame:
        """The distinct non-null `canonical_ipp` values, computed without cleaning or ranking records."""
        return self.records.select(*PERSON_KEY).dropna().distinct()

    @cached_property
    def keyed_patients(self) -> DataFrame:
        """The `canonical_ipp` and match key of each patient with a complete match key."""
        keyed_df = records.with_match_key(
            self.patients, self.settings.unknown_birth_date
        )
        return keyed_df.select(*PERSON_KEY, *records.MATCH_KEY)

    @cached_property
    def stays(self) -> DataFrame:
        """All usable address rows with their canonical patient ID."""
        return self._resolved(ADDRESSES).select(
            *stays.ADDRESS_KEY, *stays.ADDRESS_DETAILS
        )

    @cached_property
    def addresses(self) -> DataFrame:
        """Each person's deduplicated addresses, keeping the latest entry for each."""
        return pick_first(self.stays, stays.ADDRESS_KEY, stays.entry_ranking())

    @cached_property
    def address_lists(self) -> DataFrame:
        """Each person's addresses, collected into the document's `address` array."""
        entry = document.address_element()
        return collect_by_group(
            self.addresses, PERSON_KEY, stays.newest_first(), entry, "address"
        )

    @cached_property
    def answers(self) -> DataFrame:
        """All research opt-out answers with their canonical patient ID."""
        return self._resolved(ANSWERS).select(*PERSON_KEY, *answers.ANSWER_FIELDS)

    @cached_property
    def latest_answers(self) -> DataFrame:
        """The effective research opt-out answer for each person."""
        return pick_first(self.answers, PERSON_KEY, answers.answer_ranking())

    @cached_property
    def documents(self) -> DataFrame:
        """One row per person: `canonical_ipp`, the nested `patient` and `patient_json`.

        All three join inputs have one row per person and are already partitioned by person, so
        the joins cannot be skewed and need no shuffle.
        """
        persons = self.best_records
        for right_df in (self.latest_answers, self.address_lists):
            persons = persons.join(right_df.hint("merge"), PERSON_KEY, "left")
        nested_df = persons.select(
            *PERSON_KEY, document.patient(self.settings).alias("patient")
        )
        return document.with_json(nested_df)

    def narrowed_to(self, canonical_ids: DataFrame, raw: Extracts) -> Consolidation:
        """Consolidate only the `raw` rows for the given distinct `canonical_ipp` values.

        Rows are filtered on their source `ipp` before cleaning, without shuffling the full
        extracts.
        """
        self_mappings = canonical_ids.select(
            col("canonical_ipp").alias("ipp"), *PERSON_KEY
        )
        direct_ids = lookup(
            self_mappings, self.redirects.select("ipp"), ["ipp"], "left_anti"
        )
        redirected_ids = lookup(self.redirects, canonical_ids, PERSON_KEY, "left_semi")
        id_mapping = SparseTable(direct_ids.unionByName(redirected_ids), ["ipp"])
        filtered_extracts = raw.map(
            lambda _, df: register.filter_by_ipp(id_mapping, df)
        )
        return Consolidation(
            clean_extracts(filtered_extracts), self.settings, id_mapping.rows
        )


class _AdaptiveConsolidation(Consolidation):
    """A consolidation with fewer shuffles, at the cost of small Spark jobs that profile the data."""

    def __init__(self, clean: Extracts, settings: Settings, redirects: DataFrame):
        self._redirected = SparseTable(redirects, ["ipp"])
        super().__init__(clean, settings, self._redirected.rows)

    def _resolved(self, extract_name: str) -> DataFrame:
        return register.with_canonical(self.clean[extract_name], self._redirected)

    @cached_property
    def addresses(self) -> DataFrame:
        return pick_first_by_owner(
            self.stays, PERSON_KEY, stays.LOCATION_FIELDS, stays.entry_ranking()
        )

    @cached_property
    def address_lists(self) -> DataFrame:
        order = stays.newest_first()
        entry = document.address_element()
        return collect_by_group(
            self.addresses, PERSON_KEY, order, entry, "address", partitioned=True
        )
