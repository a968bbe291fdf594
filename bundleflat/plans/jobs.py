"""Jobs over a folder of input tables, one function per report or table.

Every job takes ``(spark, folder)`` and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bundleflat.operators import (
    admission,
    care_quality,
    clinical,
    deliveries,
    flatten,
    identity,
    locations,
    operations,
    patient_history,
    resources,
    structure,
)
from bundleflat.plans import incremental, process, tables
from bundleflat.sources import jdbc
from bundleflat.sources import objects as store
from bundleflat.sources.jdbc import JdbcTarget
from bundleflat.sources.keyed import BucketedTable
from bundleflat.session import cut_lineage, scratch_path


def flatten_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Every current JSON bundle file to flat rows ``ResourceType, ResourceID, TextDiv``."""
    return flatten.flatten_objects(tables.objects(spark, folder))


def flatten_with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.flatten_with_lineage(tables.objects(spark, folder))


def bundle_stats(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.bundle_stats(tables.objects(spark, folder))


def current_listing(spark: SparkSession, folder: str) -> DataFrame:
    return store.current_listing(tables.objects(spark, folder))


def check_files(spark: SparkSession, folder: str) -> DataFrame:
    return admission.check_files(tables.objects(spark, folder))


def gate_batches(spark: SparkSession, folder: str) -> DataFrame:
    return admission.gate_batches(tables.objects(spark, folder))


def admit_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.admit_deliveries(tables.upload_requests(spark, folder))


def dedupe_upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.dedupe_requests(tables.upload_requests(spark, folder))


def rejected_deliveries_by_sender(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.rejected_by_sender(tables.upload_requests(spark, folder), tables.objects(spark, folder))


def reconcile_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.reconcile_uploads(tables.upload_requests(spark, folder), tables.objects(spark, folder))


def upload_sessions_per_sender(spark: SparkSession, folder: str) -> DataFrame:
    return deliveries.upload_sessions(tables.upload_requests(spark, folder))


def check_locations(spark: SparkSession, folder: str) -> DataFrame:
    return locations.check_locations(tables.objects(spark, folder), tables.process_requests(spark, folder))


def list_location_files(spark: SparkSession, folder: str) -> DataFrame:
    return locations.list_location_files(tables.objects(spark, folder), tables.process_requests(spark, folder))


def process_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts of every process request without publishing anything."""
    return process.process_requests(tables.objects(spark, folder), tables.process_requests(spark, folder))


def process_batch(spark: SparkSession, folder: str, target: JdbcTarget) -> DataFrame:
    """Handle every process request; each admitted one replaces ``target`` with its rows, in order."""
    return process.process_requests(
        tables.objects(spark, folder),
        tables.process_requests(spark, folder),
        publish=jdbc.TableReplacement(spark, target),
    )


def publish_flat_table(spark: SparkSession, folder: str, target: JdbcTarget) -> DataFrame:
    """Flatten every current JSON bundle file and replace ``target`` with the rows, all or
    nothing; returns the table read back after the write."""
    rows = cut_lineage(flatten_bundles(spark, folder))
    jdbc.replace_table(rows, target, expected_rows=rows.count())
    return jdbc.read_table(spark, target)


def read_published_table(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    """Every row of the published table, read in parallel predicate splits."""
    return jdbc.read_table(spark, target)


def count_published_rows(spark: SparkSession, target: JdbcTarget) -> DataFrame:
    """``SELECT count(*)`` of the published table, evaluated by the database."""
    return jdbc.count_query(spark, target)


def preview_flat_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """Up to ``n`` flat rows for a quick look; which rows is not fixed."""
    return flatten_bundles(spark, folder).limit(n)


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return resources.latest_resources(resources.current_occurrences(tables.objects(spark, folder)))


def _latest_shared(spark: SparkSession, folder: str) -> DataFrame:
    """Latest resources materialised once, for jobs that read several typed tables."""
    return cut_lineage(_latest(spark, folder))


def dedupe_resources(spark: SparkSession, folder: str) -> DataFrame:
    return resources.dedupe_resources(_latest(spark, folder))


def patients_table(spark: SparkSession, folder: str) -> DataFrame:
    return resources.patients_table(_latest(spark, folder))


def encounters_table(spark: SparkSession, folder: str) -> DataFrame:
    return resources.encounters_table(_latest(spark, folder))


def observations_table(spark: SparkSession, folder: str) -> DataFrame:
    return resources.observations_table(_latest(spark, folder))


def clinical_events_table(spark: SparkSession, folder: str) -> DataFrame:
    return resources.clinical_events_table(_latest(spark, folder))


def redelivered_resources(spark: SparkSession, folder: str) -> DataFrame:
    return resources.redelivered_resources(resources.current_occurrences(tables.objects(spark, folder)))


def resources_per_sender_type(spark: SparkSession, folder: str) -> DataFrame:
    return resources.resources_per_sender_type(_latest(spark, folder))


def resolve_patient_references(spark: SparkSession, folder: str) -> DataFrame:
    return resources.patient_references(tables.objects(spark, folder))


def observation_code_stats(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.observation_code_stats(observations_table(spark, folder))


def encounter_duration_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.encounter_duration_by_class(encounters_table(spark, folder))


def condition_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.condition_prevalence(clinical_events_table(spark, folder))


def patients_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.patients_by_age_band(patients_table(spark, folder))


def top_medications_per_sender(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest_shared(spark, folder)
    return clinical.top_medications_per_sender(
        resources.clinical_events_table(latest), resources.patients_table(latest)
    )


def daily_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.daily_observation_counts(observations_table(spark, folder))


def patient_summary(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest_shared(spark, folder)
    return clinical.patient_summary(
        resources.patients_table(latest),
        resources.encounters_table(latest),
        resources.observations_table(latest),
        resources.clinical_events_table(latest),
    )


def latest_observation_per_patient_code(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.latest_observation_per_patient_code(observations_table(spark, folder))


def patient_encounter_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.patient_encounter_timeline(encounters_table(spark, folder))


def observation_value_changes(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.observation_value_changes(observations_table(spark, folder))


def encounter_observation_counts(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest_shared(spark, folder)
    return clinical.encounter_observation_counts(
        resources.encounters_table(latest), resources.observations_table(latest)
    )


def approx_distinct_patients_per_sender(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.approx_distinct_patients_per_sender(resources.current_occurrences(tables.objects(spark, folder)))


def approx_observation_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return clinical.approx_observation_value_quantiles(observations_table(spark, folder))


def sender_delivery_daily(spark: SparkSession, folder: str) -> DataFrame:
    return operations.sender_delivery_daily(tables.objects(spark, folder), tables.senders(spark, folder))


def sender_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return operations.sender_quality_scorecard(tables.objects(spark, folder), tables.senders(spark, folder))


def verify_object_digests(spark: SparkSession, folder: str) -> DataFrame:
    return operations.verify_object_digests(tables.objects(spark, folder))


def duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    return operations.duplicate_bodies(tables.objects(spark, folder))


def ambiguous_location_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    return operations.ambiguous_location_prefixes(tables.objects(spark, folder))


def _verdicts(spark: SparkSession, folder: str) -> DataFrame:
    from bundleflat.operators.batches import request_verdicts

    return cut_lineage(request_verdicts(tables.objects(spark, folder), tables.process_requests(spark, folder)))


def late_arrivals_after_processing(spark: SparkSession, folder: str) -> DataFrame:
    return operations.late_arrivals(tables.objects(spark, folder), _verdicts(spark, folder))


def process_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    return operations.process_outcomes_daily(_verdicts(spark, folder))


def unprocessed_folders(spark: SparkSession, folder: str) -> DataFrame:
    objects = tables.objects(spark, folder)
    return operations.unprocessed_folders(objects, admission.gate_batches(objects), _verdicts(spark, folder))


def resource_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    return operations.resource_type_profile(flatten_bundles(spark, folder))


def narrative_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    return operations.narrative_plain_text(flatten_with_lineage(spark, folder))


def narrative_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    return operations.narrative_length_profile(flatten_with_lineage(spark, folder))


def quarantine_malformed_files(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Current JSON files the flatten step cannot read, with the reason; written as a table at
    ``out_path`` (a fresh folder under the checkpoint folder when not given) and read back."""
    reasons = flatten.quarantine_reasons(tables.objects(spark, folder))
    return operations.quarantine(reasons, out_path or scratch_path(spark, "quarantine"))


def write_flat_partitioned(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Flat rows with their file written as Parquet partitioned by resource type at
    ``out_path`` (a fresh folder under the checkpoint folder when not given), read back."""
    return operations.write_flat_partitioned(flatten_with_lineage(spark, folder), out_path or scratch_path(spark, "flat"))


def _patient_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    objects = tables.objects(spark, folder)
    return store.from_current(
        objects, lambda versions: resources.entry_occurrences(versions, exact_ids=True).where(F.col("resource_type") == "Patient")
    )


def link_patient_identities(spark: SparkSession, folder: str) -> DataFrame:
    return identity.link_patient_identities(_patient_occurrences(spark, folder))


def _latest_and_persons(spark: SparkSession, folder: str, types: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Latest resources of ``types`` and the linked persons, from one pass over the bodies."""
    typed = resources.written_occurrences(tables.objects(spark, folder), types, identity.link_fields())
    latest = resources.latest_resources(resources.with_resolved_references(typed))
    return latest, identity.link_patient_identities(typed)


def person_level_summary(spark: SparkSession, folder: str) -> DataFrame:
    latest, persons = _latest_and_persons(spark, folder, ["Patient", "Encounter", "Observation"])
    latest = cut_lineage(latest)
    return identity.person_level_summary(
        persons,
        resources.patients_table(latest),
        resources.encounters_table(latest),
        resources.observations_table(latest),
    )


def inpatient_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Hospital stays per sender and month, and how many led to another stay within 30 days."""
    return care_quality.inpatient_returns(*_latest_and_persons(spark, folder, ["Patient", "Encounter"]))


def implausible_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations whose value lies far from what is usual for their code and unit."""
    return care_quality.implausible_observations(observations_table(spark, folder))


def patient_detail_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each patient's details stayed the same, over all deliveries."""
    return patient_history.patient_detail_history(resources.all_occurrences(tables.objects(spark, folder)))


def upsert_resources_table(
    spark: SparkSession, folder: str, table_path: str | None = None, n_batches: int = 4
) -> DataFrame:
    """Maintain the keyed resource table by merging the delivered versions batch by batch in
    arrival (``object_id``) order; returns the table after the last merge."""
    objects = tables.objects(spark, folder)
    table = BucketedTable(spark, table_path or scratch_path(spark, "resources"), "resource_id")
    cuts = objects.approxQuantile("object_id", [i / n_batches for i in range(1, n_batches)], 0.001)
    lower = None
    for upper in [*cuts, None]:
        batch = objects
        if lower is not None:
            batch = batch.where(F.col("object_id") > F.lit(lower))
        if upper is not None:
            batch = batch.where(F.col("object_id") <= F.lit(upper))
        incremental.merge_resource_batch(batch, table)
        lower = upper
    return incremental.resource_table(table)


def _current_resources(spark: SparkSession, folder: str) -> DataFrame:
    """Every resource of the current objects, those without a type or an id included."""
    objects = tables.objects(spark, folder)
    return store.from_current(objects, resources.entry_resources)


def resource_path_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every scalar leaf of every current resource as ``(resource, path, kind, value)``."""
    return structure.resource_path_values(_current_resources(spark, folder))


def field_shape_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return structure.field_shape_conflicts(_current_resources(spark, folder))


def infer_bundle_schema(spark: SparkSession, folder: str) -> DataFrame:
    objects = tables.objects(spark, folder)
    bundles = store.from_current(objects, lambda versions: flatten.explode_bundles(flatten.parsed_bodies(versions)))
    return structure.infer_bundle_schema(bundles, _current_resources(spark, folder))


def typed_tables_from_path_map(
    spark: SparkSession, folder: str, path_map: Mapping[str, Sequence[tuple[str, str, str]]] = structure.DEFAULT_PATH_MAP
) -> DataFrame:
    """The typed tables of every resource type of ``path_map`` in one frame: a row per resource, with
    its fields in the struct column named after its type."""
    return structure.typed_resources(_current_resources(spark, folder), path_map)


def validate_resource_conformance(spark: SparkSession, folder: str) -> DataFrame:
    return structure.conformance_violations(_current_resources(spark, folder))


def load_profile_by_sender_type(spark: SparkSession, folder: str) -> DataFrame:
    """Flat-row quality per sender and resource type, for the dashboard the flat table feeds."""
    return operations.load_profile_by_sender_type(flatten_with_lineage(spark, folder))
