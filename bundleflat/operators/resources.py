"""Resource occurrences, their latest versions and the typed clinical tables built on them.

An occurrence is an ``entry.resource`` object with a string ``resourceType`` and an id
(a numeric id gives its digits) in a bundle of a readable current ``.json`` object.  The
same resource can be delivered many times; the chosen occurrence of a
``(resource_type, resource_id)`` has the greatest ``meta.lastUpdated`` instant (null
lowest), then ``uploaded_at``, ``object_id``, bundle and entry position.

References to patients and encounters hold within a bundle: ``Patient/<x>`` gives ``x``;
``urn:uuid:...`` gives the id of the entry of that type whose ``fullUrl`` equals it in the same
bundle, found with an equi-join on the bundle and the URL, so that work grows linearly with a
bundle's size.

All type-specific fields are extracted map-side in one pass over the bodies, then a single
partial aggregate keeps the chosen occurrence of every resource.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.functions import json_body as jb
from bundleflat.functions.instants import minutes_between, parse_date, parse_instant
from bundleflat.functions.paths import sender_code_of
from bundleflat.operators.flatten import explode_bundles, explode_entries, parsed_bodies
from bundleflat.session import cut_lineage
from bundleflat.sources.objects import from_current

NATIONAL_ID_SYSTEM = "urn:example:national-id"
EVENT_TYPES = ("Condition", "MedicationRequest", "Procedure", "Immunization", "AllergyIntolerance")

# Fields that decide which occurrence of a resource is chosen, most significant first.
CHOICE_ORDER = ["last_updated", "uploaded_at", "object_id", "bundle_index", "entry_index"]


def resolve_references(rows: DataFrame, targets: DataFrame, resource_type: str, ref: str, out: str) -> DataFrame:
    """Adds ``out``, the id that the reference in column ``ref`` points at: ``<Type>/<x>`` gives
    ``x``; ``urn:uuid:...`` the id of the first entry of ``resource_type`` with that ``fullUrl`` in
    the same bundle; anything else null.

    Both frames carry ``object_id`` and ``bundle_index``; ``targets`` also ``entry_index, full_url,
    resource_type, resource_id``.
    """
    urls = (
        targets.where((F.col("resource_type") == resource_type) & F.col("full_url").startswith("urn:uuid:"))
        .groupBy("object_id", "bundle_index", F.col("full_url").alias(ref))
        .agg(F.min_by("resource_id", "entry_index").alias("_by_url"))
    )
    prefix = f"{resource_type}/"
    direct = F.when(F.col(ref).startswith(prefix), F.substring(F.col(ref), len(prefix) + 1, 1 << 30))
    found = rows.join(urls, ["object_id", "bundle_index", ref], "left")
    return found.withColumn(out, F.coalesce(direct, "_by_url")).drop("_by_url")


def entry_resources(objects: DataFrame, exact_ids: bool = False) -> DataFrame:
    """Every ``entry.resource`` object in every readable version (not only current ones),
    map-side, those without a type or an id included: ``object_id, object_key, uploaded_at,
    bundle_index, entry_index, full_url, resource, resource_type, resource_id``.

    ``exact_ids`` gives numeric ids with all their digits; ``resource`` then holds them as text."""
    entries = explode_entries(explode_bundles(parsed_bodies(objects, exact_ids=exact_ids)))
    found = entries.select(
        "object_id",
        "object_key",
        "uploaded_at",
        F.col("bundle_index").cast("int").alias("bundle_index"),
        F.col("entry_index").cast("int").alias("entry_index"),
        jb.v_strict_string(F.col("entry"), "$.fullUrl").alias("full_url"),
        F.try_variant_get("entry", "$.resource", "variant").alias("resource"),
    )
    return found.where(F.schema_of_variant("resource").startswith("OBJECT")).select(
        "*",
        jb.v_strict_string(F.col("resource"), "$.resourceType").alias("resource_type"),
        jb.v_id(F.col("resource"), "$.id").alias("resource_id"),
    )


def entry_occurrences(objects: DataFrame, exact_ids: bool = False) -> DataFrame:
    """The rows of :func:`entry_resources` that have a type and an id."""
    return entry_resources(objects, exact_ids).where(F.col("resource_type").isNotNull() & F.col("resource_id").isNotNull())


def _first_code(r: Column, path: str) -> Column:
    return jb.v_string(r, f"{path}.coding[0].code")


def _patient_ref(r: Column, rt: Column) -> Column:
    """The patient reference of a resource: ``subject``, or ``patient`` for immunizations."""
    return F.when(rt == "Immunization", jb.v_strict_string(r, "$.patient.reference")).otherwise(
        jb.v_strict_string(r, "$.subject.reference")
    )


def _typed_fields(occ: DataFrame, more: Sequence[Column] = ()) -> DataFrame:
    """The fields every typed table needs, and ``more``, extracted once per occurrence.  A field is
    only computed for the resource types that use it."""
    r = F.col("resource")
    rt = F.col("resource_type")

    def is_(*types: str) -> Column:
        return rt.isin(*types)

    return occ.select(
        "object_id",
        "object_key",
        "uploaded_at",
        "bundle_index",
        "entry_index",
        "full_url",
        "resource_type",
        "resource_id",
        parse_instant(jb.v_strict_string(r, "$.meta.lastUpdated")).alias("last_updated"),
        F.when(is_("Patient"), jb.v_string(r, "$.name[0].family")).alias("family"),
        F.when(is_("Patient"), jb.v_string(r, "$.name[0].given[0]")).alias("given"),
        F.when(is_("Patient"), F.lower(jb.v_string(r, "$.gender"))).alias("gender"),
        F.when(is_("Patient"), jb.v_string(r, "$.birthDate")).alias("birth_text"),
        F.when(
            is_("Patient"),
            F.replace(
                jb.v_string(
                    F.get(
                        F.filter(
                            F.try_variant_get(r, "$.identifier", "array<variant>"),
                            lambda i: jb.v_strict_string(i, "$.system") == NATIONAL_ID_SYSTEM,
                        ),
                        0,
                    ),
                    "$.value",
                ),
                F.lit(" "),
                F.lit(""),
            ),
        ).alias("national_id"),
        F.when(~is_("Patient"), _patient_ref(r, rt)).alias("patient_ref"),
        F.when(is_("Observation"), jb.v_strict_string(r, "$.encounter.reference")).alias("encounter_ref"),
        F.when(
            is_("Condition"), jb.v_string(r, "$.clinicalStatus.coding[0].code")
        ).otherwise(jb.v_strict_string(r, "$.status")).alias("status"),
        F.when(is_("Encounter"), jb.v_string(r, "$.class.code")).alias("class_code"),
        F.when(is_("Encounter"), parse_instant(jb.v_strict_string(r, "$.period.start"))).alias("start_at"),
        F.when(is_("Encounter"), parse_instant(jb.v_strict_string(r, "$.period.end"))).alias("end_at"),
        F.when(is_("Observation", "Condition", "Procedure", "AllergyIntolerance"), _first_code(r, "$.code"))
        .when(is_("MedicationRequest"), _first_code(r, "$.medicationCodeableConcept"))
        .when(is_("Immunization"), _first_code(r, "$.vaccineCode"))
        .alias("code"),
        F.when(is_("Observation"), parse_instant(jb.v_strict_string(r, "$.effectiveDateTime")))
        .when(is_("Condition"), parse_instant(jb.v_strict_string(r, "$.onsetDateTime")))
        .when(is_("MedicationRequest"), parse_instant(jb.v_strict_string(r, "$.authoredOn")))
        .when(is_("Procedure"), parse_instant(jb.v_strict_string(r, "$.performedDateTime")))
        .when(is_("Immunization"), parse_instant(jb.v_strict_string(r, "$.occurrenceDateTime")))
        .when(is_("AllergyIntolerance"), parse_instant(jb.v_strict_string(r, "$.recordedDate")))
        .alias("event_at"),
        F.when(is_("Observation"), jb.v_number(r, "$.valueQuantity.value")).alias("value"),
        F.when(is_("Observation"), jb.v_string(r, "$.valueQuantity.unit")).alias("unit"),
        F.when(is_("Observation"), jb.v_string(r, "$.valueString")).alias("value_string"),
        *more,
    )


PAYLOAD = [
    "object_key",
    "family",
    "given",
    "gender",
    "birth_text",
    "national_id",
    "patient_id",
    "encounter_id",
    "status",
    "class_code",
    "start_at",
    "end_at",
    "code",
    "event_at",
    "value",
    "unit",
    "value_string",
]


def all_occurrences(objects: DataFrame) -> DataFrame:
    """Typed occurrences of every version, superseded ones included; references are not resolved."""
    return _typed_fields(entry_occurrences(objects, exact_ids=True))


def written_occurrences(objects: DataFrame, types: Sequence[str] | None = None, more: Sequence[Column] = ()) -> DataFrame:
    """Typed occurrences of current objects in a written table without narratives, for which the bodies are
    parsed once; references are not resolved.

    ``types`` leaves out other resource types before their fields are read; ``more`` are further
    columns taken from ``resource``."""

    def typed(versions: DataFrame) -> DataFrame:
        found = entry_occurrences(versions, exact_ids=True)
        return _typed_fields(found if types is None else found.where(F.col("resource_type").isin(*types)), more)

    return cut_lineage(from_current(objects, typed), "occurrences")


def with_resolved_references(typed: DataFrame) -> DataFrame:
    """``typed`` occurrences with ``patient_id`` and ``encounter_id``; it has to hold the resources pointed at."""
    resolved = resolve_references(typed, typed, "Patient", "patient_ref", "patient_id")
    return resolve_references(resolved, typed, "Encounter", "encounter_ref", "encounter_id")


def current_occurrences(objects: DataFrame) -> DataFrame:
    """Typed occurrences of current objects; one row per occurrence, nothing deduplicated."""
    return with_resolved_references(written_occurrences(objects))


def latest_resources(occurrences: DataFrame) -> DataFrame:
    """The chosen occurrence of every ``(resource_type, resource_id)`` with its typed fields
    and ``n_occurrences``; a partial aggregate, safe for resources delivered very often."""
    chosen = occurrences.groupBy("resource_type", "resource_id").agg(
        F.max(F.struct(*CHOICE_ORDER, *PAYLOAD)).alias("c"), F.count(F.lit(1)).alias("n_occurrences")
    )
    return chosen.select(
        "resource_type",
        "resource_id",
        *[F.col(f"c.{c}").alias(c) for c in CHOICE_ORDER + PAYLOAD],
        F.col("n_occurrences").cast("bigint"),
    )


def dedupe_resources(latest: DataFrame) -> DataFrame:
    return latest.select("resource_type", "resource_id", "last_updated", "object_key", "n_occurrences")


def patients_table(latest: DataFrame) -> DataFrame:
    birth = F.col("birth_text")
    year_text = F.substring(birth, 1, 4)
    return latest.where(F.col("resource_type") == "Patient").select(
        F.col("resource_id").alias("patient_id"),
        "family",
        "given",
        "gender",
        parse_date(birth).alias("birth_date"),
        F.when(year_text.rlike("^[0-9]{4}$"), year_text.cast("int")).alias("birth_year"),
        "national_id",
        sender_code_of("object_key").alias("sender_code"),
    )


def encounters_table(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("resource_type") == "Encounter").select(
        F.col("resource_id").alias("encounter_id"),
        "patient_id",
        "status",
        "class_code",
        "start_at",
        "end_at",
        minutes_between("end_at", "start_at").alias("duration_minutes"),
    )


def observations_table(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("resource_type") == "Observation").select(
        F.col("resource_id").alias("observation_id"),
        "patient_id",
        "encounter_id",
        "status",
        "code",
        F.col("event_at").alias("effective_at"),
        "value",
        "unit",
        "value_string",
    )


def clinical_events_table(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("resource_type").isin(*EVENT_TYPES)).select(
        "resource_type", "resource_id", "patient_id", "code", "status", "event_at"
    )


def redelivered_resources(occurrences: DataFrame) -> DataFrame:
    """Resources found in at least two distinct files, with file, sender and occurrence counts.

    Occurrences are first reduced per ``(resource, file)``, so the distinct counts that
    follow work on one row per file and resource.
    """
    per_file = occurrences.groupBy("resource_type", "resource_id", "object_key").agg(F.count(F.lit(1)).alias("n"))
    per_resource = per_file.groupBy("resource_type", "resource_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct(sender_code_of("object_key")).alias("n_senders"),
        F.sum("n").alias("n_occurrences"),
    )
    return per_resource.where(F.col("n_files") >= 2).select(
        "resource_type",
        "resource_id",
        F.col("n_files").cast("bigint"),
        F.col("n_senders").cast("bigint"),
        F.col("n_occurrences").cast("bigint"),
    )


def resources_per_sender_type(latest: DataFrame) -> DataFrame:
    return (
        latest.groupBy(sender_code_of("object_key").alias("sender_code"), "resource_type")
        .agg(F.count(F.lit(1)).alias("n_resources"), F.sum("n_occurrences").alias("n_occurrences"))
        .select(
            "sender_code",
            "resource_type",
            F.col("n_resources").cast("bigint"),
            F.col("n_occurrences").cast("bigint"),
        )
    )


def patient_references(objects: DataFrame) -> DataFrame:
    """Every non-Patient occurrence that points at a patient, with the reference resolved in
    its bundle and a flag for references that lead to no Patient anywhere."""
    r = F.col("resource")
    ref = F.coalesce(jb.v_strict_string(r, "$.subject.reference"), jb.v_strict_string(r, "$.patient.reference"))
    fields = ["object_id", "object_key", "bundle_index", "entry_index", "full_url", "resource_type", "resource_id"]
    found = from_current(objects, lambda versions: entry_occurrences(versions, exact_ids=True).select(*fields, ref.alias("reference")))
    occ = cut_lineage(found, "references")
    patients = occ.where(F.col("resource_type") == "Patient")
    pointing = occ.where((F.col("resource_type") != "Patient") & F.col("reference").isNotNull())
    refs = resolve_references(pointing, patients, "Patient", "reference", "patient_id")
    known = patients.select(F.col("resource_id").alias("patient_id")).distinct().withColumn("known", F.lit(True))
    resolved_by = F.when(F.col("reference").startswith("Patient/"), "type_id").otherwise("fullUrl")
    return refs.join(known, "patient_id", "left").select(
        "object_key",
        "bundle_index",
        "entry_index",
        "resource_type",
        "resource_id",
        "reference",
        "patient_id",
        F.when(F.col("patient_id").isNotNull(), resolved_by).alias("resolved_by"),
        (F.col("patient_id").isNull() | F.col("known").isNull()).alias("dangling"),
    )
