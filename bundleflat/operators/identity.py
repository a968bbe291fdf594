"""Linking the Patient ids that different senders give to the same person.

Two ids are joined when occurrences of both carry an identifier with equal ``system`` and
equal ``value`` once spaces are removed, or when one links to the other with
``link[].other.reference = 'Patient/<id>'``.  Persons are the connected components.

Identifier groups are turned into edges from each member to the group's smallest id (a
star, never all pairs), and components are found by iterated min-label propagation with
pointer jumping.  Every iteration is a join and a partial aggregate, and its result is
checkpointed to the shared checkpoint folder so lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.functions import json_body as jb
from bundleflat.session import cut_lineage


def link_fields() -> list[Column]:
    """``idents`` and ``refs``: the identifiers and link targets of a Patient in column ``resource``, null for
    other resource types."""

    def identifier(i: Column) -> Column:
        return F.named_struct(
            F.lit("system"),
            jb.v_string(i, "$.system"),
            F.lit("value"),
            F.replace(jb.v_string(i, "$.value"), F.lit(" "), F.lit("")),
        )

    idents = F.transform(F.try_variant_get("resource", "$.identifier", "array<variant>"), identifier)
    refs = F.transform(
        F.try_variant_get("resource", "$.link", "array<variant>"), lambda link: jb.v_strict_string(link, "$.other.reference")
    )
    is_patient = F.col("resource_type") == "Patient"
    return [F.when(is_patient, idents).alias("idents"), F.when(is_patient, refs).alias("refs")]


def patient_links(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(nodes, edges)`` from Patient occurrences with their :func:`link_fields`: nodes ``id``; undirected
    edges ``src, dst`` with ``src != dst``."""
    pats = patients.where(F.col("resource_type") == "Patient").select(F.col("resource_id").alias("id"), "idents", "refs")
    nodes = pats.select("id").distinct()
    members = (
        pats.select("id", F.explode("idents").alias("i"))
        .select("id", F.col("i.system").alias("system"), F.col("i.value").alias("value"))
        .where(F.col("system").isNotNull() & F.col("value").isNotNull())
        .distinct()
    )
    hubs = members.groupBy("system", "value").agg(F.min("id").alias("hub"))
    star = members.join(hubs, ["system", "value"]).select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    linked = (
        pats.select(F.col("id").alias("src"), F.explode("refs").alias("ref"))
        .where(F.col("ref").startswith("Patient/"))
        .select("src", F.substring("ref", len("Patient/") + 1, 1 << 30).alias("dst"))
        .join(nodes.select(F.col("id").alias("dst")), "dst", "left_semi")
    )
    edges = star.unionByName(linked).where(F.col("src") != F.col("dst"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return nodes, both


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component``: the smallest id (binary order) of each node's component.

    Each round gives every node the smallest label among itself and its neighbours, then
    jumps each label to its own label.  Rounds stop when no label changes.
    """
    edges = cut_lineage(edges, "edges")
    labels = cut_lineage(nodes.select("id", F.col("id").alias("label")), "labels")
    while True:
        offered = edges.join(labels.select(F.col("id").alias("src"), "label"), "src").select(
            F.col("dst").alias("id"), "label", F.lit(None).cast(labels.schema["label"].dataType).alias("before")
        )
        # Each node's own row carries its previous label through the aggregate, so the round
        # can tell whether anything changed without joining the old labels again.
        smallest = (
            labels.select("id", "label", F.col("label").alias("before"))
            .unionByName(offered)
            .groupBy("id")
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
        )
        jumped = (
            smallest.join(smallest.select(F.col("id").alias("label"), F.col("label").alias("label2")), "label", "left")
            .select("id", F.least("label", F.coalesce("label2", "label")).alias("label"), "before")
        )
        nxt = cut_lineage(jumped.select("id", "label", (F.col("label") != F.col("before")).alias("changed")), "labels")
        labels = nxt.select("id", "label")
        if nxt.where("changed").limit(1).count() == 0:
            break
    return labels.select("id", F.col("label").alias("component"))


def link_patient_identities(occurrences: DataFrame) -> DataFrame:
    """``patient_id, person_id, cluster_size`` for every Patient id.

    ``occurrences`` are a written table with the :func:`link_fields`, or hold each ``resource``.  From the
    latter these fields are taken in one pass, so the bodies are parsed once however often they are used.
    """
    if "refs" not in occurrences.columns:
        patients = occurrences.where(F.col("resource_type") == "Patient")
        occurrences = cut_lineage(patients.select("resource_type", "resource_id", *link_fields()), "patients")
    nodes, edges = patient_links(occurrences)
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("patient_id"), F.col("component").alias("person_id"), F.col("cluster_size").cast("bigint")
    )


def person_level_summary(
    persons: DataFrame, patients: DataFrame, encounters: DataFrame, observations: DataFrame
) -> DataFrame:
    """Per person: Patient ids, senders holding them, and encounters and observations in total."""
    ids = persons.select("patient_id", "person_id")
    senders = ids.join(patients.select("patient_id", "sender_code"), "patient_id", "left")
    per_person = senders.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_patient_ids"), F.count_distinct("sender_code").alias("n_senders")
    )

    def count_by_person(df: DataFrame, name: str) -> DataFrame:
        per_patient = df.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
        return per_patient.join(ids, "patient_id").groupBy("person_id").agg(F.sum("n").alias(name))

    out = per_person.join(count_by_person(encounters, "n_encounters"), "person_id", "left").join(
        count_by_person(observations, "n_observations"), "person_id", "left"
    )
    zero: Column = F.lit(0)
    return out.select(
        "person_id",
        F.col("n_patient_ids").cast("bigint"),
        F.col("n_senders").cast("bigint"),
        F.coalesce("n_encounters", zero).cast("bigint").alias("n_encounters"),
        F.coalesce("n_observations", zero).cast("bigint").alias("n_observations"),
    )
