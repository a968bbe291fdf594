"""The structure of resources: inferred schemas, every leaf path, shape conflicts, typed
tables from a path map, and conformance to the clinical message standard.

:func:`walk_resources` gives every node of each resource's JSON tree in one pass over its text,
however deep it is.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.functions import json_body as jb
from bundleflat.functions.instants import parse_instant
from bundleflat.session import cut_lineage

OCCURRENCE_KEYS = ["object_key", "bundle_index", "entry_index", "resource_type", "resource_id"]


class _Number(str):
    """A JSON number as it is written."""


_DECODER = json.JSONDecoder(parse_int=_Number, parse_float=_Number)
_KINDS = {dict: "object", list: "array", str: "string", _Number: "number", bool: "boolean", type(None): "null"}
NODES_AT_ONCE = 50_000


def _nodes(resource: str, max_depth: float) -> Iterator[tuple[str, str, str, object, bool]]:
    """``path, generic_path, kind, value, done`` of every node of a resource, given as JSON text."""
    waiting = [("$", "$", _DECODER.decode(resource), 0)]
    while waiting:
        path, generic, value, depth = waiting.pop()
        kind, done = _KINDS[type(value)], depth < max_depth
        yield path, generic, kind, value, done
        if not done:
            continue
        if kind == "object":
            waiting += [(f"{path}.{k}", f"{generic}.{k}", v, depth + 1) for k, v in value.items()]
        elif kind == "array":
            generic += "[*]"
            waiting += [(f"{path}[{i}]", generic, v, depth + 1) for i, v in enumerate(value)]


def _scalar_text(kind: str, value: object) -> str | None:
    if kind == "boolean":
        return "true" if value else "false"
    return value if kind in ("string", "number") else None


def _with_json(occurrences: DataFrame, keys: Sequence[str]) -> DataFrame:
    return occurrences.where(F.col("resource").isNotNull()).select(*keys, F.to_json("resource").alias("resource"))


def walk_resources(occurrences: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Every node of every resource: ``OCCURRENCE_KEYS``, ``path`` (with array positions,
    such as ``$.name[0].given[1]``), ``generic_path`` (``[*]`` for positions), ``kind`` and
    ``value`` (text of a scalar; null for containers and JSON null).  ``done`` is false for a
    node that ``max_depth`` levels did not finish."""
    deepest = float("inf") if max_depth is None else max_depth
    names = ["path", "generic_path", "kind", "value", "done"]

    def batch(rows: pa.RecordBatch, places: list[int], found: list[tuple]) -> pa.RecordBatch:
        own = rows.take(pa.array(places, pa.int32()))
        types = [pa.string()] * 4 + [pa.bool_()]
        columns = [pa.array(column, t) for column, t in zip(zip(*found), types)]
        return pa.RecordBatch.from_arrays([*own.columns, *columns], [*OCCURRENCE_KEYS, *names])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            keys = rows.select(OCCURRENCE_KEYS)
            places, found = [], []
            for place, resource in enumerate(rows.column("resource")):
                for path, generic, kind, value, done in _nodes(resource.as_py(), deepest):
                    places.append(place)
                    found.append((path, generic, kind, _scalar_text(kind, value), done))
                    if len(found) == NODES_AT_ONCE:
                        yield batch(keys, places, found)
                        places, found = [], []
            if found:
                yield batch(keys, places, found)

    texts = _with_json(occurrences, OCCURRENCE_KEYS)
    nodes = "path string, generic_path string, kind string, value string, done boolean"
    keys = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in texts.drop("resource").schema)
    return texts.mapInArrow(walk, f"{keys}, {nodes}")


def max_nesting(occurrences: DataFrame) -> int:
    """The deepest container nesting of any resource, in one aggregate pass: strings are
    stripped from the resource's JSON text, then the depth of the remaining brackets is
    tracked with a fold over them."""
    text = F.to_json(F.col("resource"))
    # Escaped characters go first, so string literals hold no quotes and match "[^"]*".
    unescaped = F.regexp_replace(text, r"\\.", "")
    brackets = F.regexp_replace(F.regexp_replace(unescaped, r'"[^"]*"', ""), r"[^\[\]{}]", "")

    def step(acc: Column, c: Column) -> Column:
        depth = acc["depth"] + F.when(c.isin("{", "["), 1).otherwise(-1)
        return F.named_struct(F.lit("depth"), depth, F.lit("deepest"), F.greatest(acc["deepest"], depth))

    start = F.named_struct(F.lit("depth"), F.lit(0), F.lit("deepest"), F.lit(0))
    deepest = F.aggregate(F.split(brackets, ""), start, step)["deepest"]
    found = occurrences.agg(F.max(deepest)).first()[0]
    return int(found or 0)


def resource_path_values(occurrences: DataFrame, max_depth: int | None = None) -> DataFrame:
    """One row per scalar leaf of every resource: where it is, its JSON kind and its text.

    With ``max_depth`` a resource that needs more levels than that raises an error."""
    nodes = walk_resources(occurrences, max_depth)
    if max_depth is not None:
        # The check sits in a column that every caller reads, so that it is never pruned away.
        nodes = nodes.withColumn("kind", F.when(F.col("done"), F.col("kind")).otherwise(_too_deep(max_depth)))
    return nodes.where(~F.col("kind").isin("object", "array")).select(*OCCURRENCE_KEYS, "path", "kind", "value")


def _too_deep(max_depth: int) -> Column:
    return F.raise_error(F.lit(f"a resource is nested deeper than {max_depth} levels")).cast("string")


def count_shapes(occurrences: DataFrame, max_depth: int | None = None) -> DataFrame:
    """``object_key, resource_type, path, shape, n``: how many values of each JSON kind the resources of a
    file hold at each path (array positions generalised to ``[*]``).  Tasks add up what they read
    together, so a file may have several rows for one path and kind.  ``shape`` is null for nodes that
    ``max_depth`` levels did not finish."""
    deepest = float("inf") if max_depth is None else max_depth
    names = ["object_key", "resource_type", "path", "shape", "n"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            counts: dict[tuple, Counter] = {}
            for key, resource_type, resource in zip(*(column.to_pylist() for column in rows.columns)):
                own = counts.setdefault((key, resource_type), Counter())
                own.update((generic, kind if done else None) for _, generic, kind, _, done in _nodes(resource, deepest))
            found = [(*file, *shape, n) for file, own in counts.items() for shape, n in own.items()]
            if found:
                types = [pa.string()] * 4 + [pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    texts = _with_json(occurrences, ["object_key", "resource_type"])
    return texts.mapInArrow(count, "object_key string, resource_type string, path string, shape string, n bigint")


def field_shape_conflicts(occurrences: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Field paths (array positions generalised to ``[*]``) of a resource type that hold
    values of more than one JSON kind, JSON null aside; one row per (type, path, kind)
    with the files and values of that kind."""
    counts = count_shapes(occurrences, max_depth)
    if max_depth is not None:
        counts = counts.withColumn("shape", F.coalesce("shape", _too_deep(max_depth)))
    counts = cut_lineage(counts.where(F.col("shape") != "null"), "shapes")
    field = ["resource_type", "path"]
    kinds = counts.select(*field, "shape").distinct().groupBy(*field).agg(F.count(F.lit(1)).alias("n_kinds"))
    # Few fields have conflicts, so only their rows are counted by file.
    mixed = counts.join(kinds.where(F.col("n_kinds") > 1), field, "left_semi")
    per_file = mixed.groupBy(*field, "shape", "object_key").agg(F.sum("n").alias("n"))
    return per_file.groupBy(*field, "shape").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_values"), F.min("object_key").alias("example_key")
    )


def infer_bundle_schema(parsed: DataFrame, occurrences: DataFrame) -> DataFrame:
    """The merged schema of all readable bundles, and of the resources of each type, as
    Spark would infer them: one row per ``scope`` (``Bundle`` or a resource type) with the
    number of documents merged and the schema in DDL form."""
    bundles = parsed.where(F.col("bundle").isNotNull()).agg(
        F.lit("Bundle").alias("scope"),
        F.count(F.lit(1)).alias("n_documents"),
        F.schema_of_variant_agg("bundle").alias("schema"),
    )
    per_type = occurrences.groupBy(F.col("resource_type").alias("scope")).agg(
        F.count(F.lit(1)).alias("n_documents"), F.schema_of_variant_agg("resource").alias("schema")
    )
    return bundles.unionByName(per_type).select("scope", F.col("n_documents").cast("bigint"), "schema")


# A caller-supplied path map: resource type -> [(JSON path, column name, Spark SQL type)].
DEFAULT_PATH_MAP: Mapping[str, Sequence[tuple[str, str, str]]] = {
    "Observation": [
        ("$.status", "status", "string"),
        ("$.code.coding[0].system", "code_system", "string"),
        ("$.code.coding[0].code", "code", "string"),
        ("$.code.coding[0].display", "code_display", "string"),
        ("$.effectiveDateTime", "effective", "string"),
        ("$.valueQuantity.value", "value", "double"),
        ("$.valueQuantity.unit", "unit", "string"),
        ("$.subject.reference", "subject", "string"),
    ],
    "Patient": [
        ("$.gender", "gender", "string"),
        ("$.birthDate", "birth_date", "date"),
        ("$.name[0].family", "family", "string"),
        ("$.identifier[0].value", "first_identifier", "string"),
    ],
    "Encounter": [
        ("$.status", "status", "string"),
        ("$.class.code", "class_code", "string"),
        ("$.period.start", "start", "string"),
        ("$.period.end", "end", "string"),
    ],
}


def typed_resources(
    occurrences: DataFrame, path_map: Mapping[str, Sequence[tuple[str, str, str]]] = DEFAULT_PATH_MAP
) -> DataFrame:
    """``resource_type, resource_id`` and one struct column per resource type of ``path_map``,
    filled for resources of that type: a field per mapped path, cast with ``try_variant_get`` (a
    value of another shape gives null).

    Fields are extracted per occurrence, map-side; one partial aggregate then keeps the chosen
    occurrence of each id (greatest ``meta.lastUpdated``, then ``uploaded_at``, ``object_id``,
    positions).
    """
    r = F.col("resource")
    rt = F.col("resource_type")
    order = [
        parse_instant(jb.v_strict_string(r, "$.meta.lastUpdated")).alias("last_updated"),
        F.col("uploaded_at"),
        F.col("object_id"),
        F.col("bundle_index"),
        F.col("entry_index"),
    ]
    typed = [
        F.when(rt == rtype, F.struct(*[F.try_variant_get(r, path, dtype).alias(name) for path, name, dtype in fields])).alias(f"fields_{i}")
        for i, (rtype, fields) in enumerate(path_map.items())
    ]
    mapped = occurrences.where(rt.isin(*path_map) & F.col("resource_id").isNotNull())
    chosen = mapped.groupBy("resource_type", "resource_id").agg(F.max(F.struct(*order, *typed)).alias("v"))
    return chosen.select(
        "resource_type", "resource_id", *[F.col(f"v.fields_{i}").alias(rtype) for i, rtype in enumerate(path_map)]
    )


def typed_tables_from_path_map(
    occurrences: DataFrame, path_map: Mapping[str, Sequence[tuple[str, str, str]]] = DEFAULT_PATH_MAP
) -> dict[str, DataFrame]:
    """One typed table per resource type of ``path_map``: ``resource_id`` plus one column per
    mapped path (see :func:`typed_resources`)."""
    every = typed_resources(occurrences, path_map)
    return {
        rtype: every.where(F.col("resource_type") == rtype).select("resource_id", f"`{rtype}`.*") for rtype in path_map
    }


# Resource types of the clinical message standard, release 4.
KNOWN_RESOURCE_TYPES = """
    Account ActivityDefinition AdverseEvent AllergyIntolerance Appointment AppointmentResponse AuditEvent Basic
    Binary BiologicallyDerivedProduct BodyStructure Bundle CapabilityStatement CarePlan CareTeam CatalogEntry
    ChargeItem ChargeItemDefinition Claim ClaimResponse ClinicalImpression CodeSystem Communication
    CommunicationRequest CompartmentDefinition Composition ConceptMap Condition Consent Contract Coverage
    CoverageEligibilityRequest CoverageEligibilityResponse DetectedIssue Device DeviceDefinition DeviceMetric
    DeviceRequest DeviceUseStatement DiagnosticReport DocumentManifest DocumentReference EffectEvidenceSynthesis
    Encounter Endpoint EnrollmentRequest EnrollmentResponse EpisodeOfCare EventDefinition Evidence EvidenceVariable
    ExampleScenario ExplanationOfBenefit FamilyMemberHistory Flag Goal GraphDefinition Group GuidanceResponse
    HealthcareService ImagingStudy Immunization ImmunizationEvaluation ImmunizationRecommendation
    ImplementationGuide InsurancePlan Invoice Library Linkage List Location Measure MeasureReport Media Medication
    MedicationAdministration MedicationDispense MedicationKnowledge MedicationRequest MedicationStatement
    MedicinalProduct MedicinalProductAuthorization MedicinalProductContraindication MedicinalProductIndication
    MedicinalProductIngredient MedicinalProductInteraction MedicinalProductManufactured MedicinalProductPackaged
    MedicinalProductPharmaceutical MedicinalProductUndesirableEffect MessageDefinition MessageHeader
    MolecularSequence NamingSystem NutritionOrder Observation ObservationDefinition OperationDefinition
    OperationOutcome Organization OrganizationAffiliation Parameters Patient PaymentNotice PaymentReconciliation
    Person PlanDefinition Practitioner PractitionerRole Procedure Provenance Questionnaire QuestionnaireResponse
    RelatedPerson RequestGroup ResearchDefinition ResearchElementDefinition ResearchStudy ResearchSubject
    RiskAssessment RiskEvidenceSynthesis Schedule SearchParameter ServiceRequest Slot Specimen SpecimenDefinition
    StructureDefinition StructureMap Subscription Substance SubstanceNucleicAcid SubstancePolymer SubstanceProtein
    SubstanceReferenceInformation SubstanceSourceMaterial SubstanceSpecification SupplyDelivery SupplyRequest Task
    TerminologyCapabilities TestReport TestScript ValueSet VerificationResult VisionPrescription
""".split()
# Required value sets of the standard for the coded elements checked here.
ADMINISTRATIVE_GENDER = ("male", "female", "other", "unknown")
OBSERVATION_STATUS = ("registered", "preliminary", "final", "amended", "corrected", "cancelled", "entered-in-error", "unknown")
ENCOUNTER_STATUS = ("planned", "arrived", "triaged", "in-progress", "onleave", "finished", "cancelled", "entered-in-error", "unknown")
NARRATIVE_STATUS = ("generated", "extensions", "additional", "empty")
# Element types of the standard, as regular expressions.
ID_PATTERN = r"^[A-Za-z0-9\-\.]{1,64}$"
DATE_PATTERN = r"^[0-9]{4}(-(0[1-9]|1[0-2])(-(0[1-9]|[12][0-9]|3[01]))?)?$"
DATETIME_PATTERN = (
    r"^[0-9]{4}(-(0[1-9]|1[0-2])(-(0[1-9]|[12][0-9]|3[01])"
    r"(T([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?(Z|(\+|-)((0[0-9]|1[0-3]):[0-5][0-9]|14:00)))?)?)?$"
)
INSTANT_PATTERN = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])T([01][0-9]|2[0-3]):[0-5][0-9]:([0-5][0-9]|60)(\.[0-9]+)?"
    r"(Z|(\+|-)((0[0-9]|1[0-3]):[0-5][0-9]|14:00))$"
)
# A contained resource, a resource of this or another server (with or without a version), or an entry's URN.
REFERENCE_PATTERN = (
    r"^(#[A-Za-z0-9\-\.]*"
    r"|(https?://\S+/)?[A-Za-z]+/[A-Za-z0-9\-\.]{1,64}(/_history/[A-Za-z0-9\-\.]{1,64})?"
    r"|urn:uuid:[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|urn:oid:[0-2](\.(0|[1-9][0-9]*))+)$"
)

# Elements the standard requires (minimum cardinality 1), per resource type.
REQUIRED_ELEMENTS = {
    "Observation": ("status", "code"),
    "Encounter": ("status", "class"),
    "Condition": ("subject",),
    "MedicationRequest": ("status", "intent", "subject"),
    "Procedure": ("status", "subject"),
    "Immunization": ("status", "vaccineCode", "patient"),
    "AllergyIntolerance": ("patient",),
    "DiagnosticReport": ("status", "code"),
}

# Date-time elements checked for their format, per resource type.
DATETIME_ELEMENTS = {
    "Observation": ("effectiveDateTime",),
    "Condition": ("onsetDateTime",),
    "MedicationRequest": ("authoredOn",),
    "Procedure": ("performedDateTime",),
    "Immunization": ("occurrenceDateTime",),
    "AllergyIntolerance": ("recordedDate",),
    "Encounter": ("period.start", "period.end"),
}


def conformance_violations(occurrences: DataFrame) -> DataFrame:
    """One row per rule a resource occurrence breaks: ``OCCURRENCE_KEYS, rule, element,
    value``.  Rules: a known type, an id and its format, ``meta.lastUpdated`` instant, required elements,
    coded values (gender and statuses), date and date-time formats, narrative status and
    ``div``, quantity values that are numbers, and reference formats of ``subject``,
    ``patient`` and ``encounter``."""
    r = F.col("resource")
    rt = F.col("resource_type")
    checks: list[Column] = []

    def rule(name: str, element: str, broken: Column, value: Column) -> None:
        checks.append(
            F.when(broken, F.named_struct(F.lit("rule"), F.lit(name), F.lit("element"), F.lit(element), F.lit("value"), value.cast("string")))
        )

    def present(path: str) -> Column:
        v = F.try_variant_get(r, path, "variant")
        return v.isNotNull() & ~F.is_variant_null(v)

    rule("required", "resourceType", rt.isNull(), jb.v_string(r, "$.resourceType"))
    rule("unknown_resource_type", "resourceType", ~rt.isin(*KNOWN_RESOURCE_TYPES), rt)
    rid = jb.v_strict_string(r, "$.id")
    rule("required", "id", ~present("$.id"), F.lit(None))
    rule("id_format", "id", present("$.id") & (rid.isNull() | ~rid.rlike(ID_PATTERN)), jb.v_string(r, "$.id"))
    lu = jb.v_strict_string(r, "$.meta.lastUpdated")
    rule("instant_format", "meta.lastUpdated", present("$.meta.lastUpdated") & (lu.isNull() | ~lu.rlike(INSTANT_PATTERN)), lu)
    for rtype, elements in REQUIRED_ELEMENTS.items():
        for element in elements:
            rule("required", element, (rt == rtype) & ~present(f"$.{element}"), F.lit(None))
    gender = jb.v_strict_string(r, "$.gender")
    rule("code_value", "gender", (rt == "Patient") & present("$.gender") & (gender.isNull() | ~gender.isin(*ADMINISTRATIVE_GENDER)), jb.v_string(r, "$.gender"))
    status = jb.v_strict_string(r, "$.status")
    for rtype, allowed in (("Observation", OBSERVATION_STATUS), ("Encounter", ENCOUNTER_STATUS)):
        rule("code_value", "status", (rt == rtype) & present("$.status") & (status.isNull() | ~status.isin(*allowed)), status)
    birth = jb.v_strict_string(r, "$.birthDate")
    rule("date_format", "birthDate", (rt == "Patient") & present("$.birthDate") & (birth.isNull() | ~birth.rlike(DATE_PATTERN)), jb.v_string(r, "$.birthDate"))
    for rtype, elements in DATETIME_ELEMENTS.items():
        for element in elements:
            value = jb.v_strict_string(r, f"$.{element}")
            rule(
                "datetime_format",
                element,
                (rt == rtype) & present(f"$.{element}") & (value.isNull() | ~value.rlike(DATETIME_PATTERN)),
                jb.v_string(r, f"$.{element}"),
            )
    text_status = jb.v_strict_string(r, "$.text.status")
    rule("narrative_status", "text.status", present("$.text") & (text_status.isNull() | ~text_status.isin(*NARRATIVE_STATUS)), text_status)
    div = jb.v_strict_string(r, "$.text.div")
    rule("narrative_div", "text.div", present("$.text") & (div.isNull() | ~div.startswith("<div")), jb.v_string(r, "$.text.div"))
    qty = F.schema_of_variant(F.try_variant_get(r, "$.valueQuantity.value", "variant"))
    rule(
        "quantity_value",
        "valueQuantity.value",
        present("$.valueQuantity.value") & (qty.isin("STRING", "BOOLEAN") | qty.startswith("OBJECT") | qty.startswith("ARRAY")),
        jb.v_string(r, "$.valueQuantity.value"),
    )
    for element in ("subject", "patient", "encounter"):
        ref = jb.v_strict_string(r, f"$.{element}.reference")
        rule(
            "reference_format",
            f"{element}.reference",
            present(f"$.{element}.reference") & (ref.isNull() | ~ref.rlike(REFERENCE_PATTERN)),
            jb.v_string(r, f"$.{element}.reference"),
        )
    found = F.filter(F.array(*checks), lambda c: c.isNotNull())
    return occurrences.select(*OCCURRENCE_KEYS, F.explode(found).alias("v")).select(
        *OCCURRENCE_KEYS, F.col("v.rule").alias("rule"), F.col("v.element").alias("element"), F.col("v.value").alias("value")
    )
