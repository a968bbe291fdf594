"""Flattening bundles into rows: one row per element of each bundle's ``entry`` array.

The per-version steps (decode, parse, explode) are narrow and run map-side in one fused
stage.  Superseded versions are left out before they are parsed, however many they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleflat.functions import json_body as jb
from bundleflat.functions.paths import is_json_key
from bundleflat.sources.objects import from_current

FLAT_COLUMNS = ("ResourceType", "ResourceID", "TextDiv")
NULL_TOKEN = "null"


def parsed_bodies(objects: DataFrame, json_keys_only: bool = True, exact_ids: bool = False) -> DataFrame:
    """Object versions with their body parsed: adds ``doc`` (VARIANT, null when unreadable)
    and drops ``content``.  ``exact_ids`` reads numeric ids as text, as they are written."""
    src = objects.where(is_json_key("object_key")) if json_keys_only else objects
    return jb.with_parsed_body(src, exact_ids=exact_ids)


def explode_bundles(parsed: DataFrame) -> DataFrame:
    """One row per bundle of each readable body, with its 0-based ``bundle_index``.

    A top-level object is bundle 0; a top-level array gives each object element at its
    position.  Unreadable bodies give no rows.
    """
    keep = [c for c in parsed.columns if c != "doc"]
    bundles = jb.with_elements(parsed, keep, jb.bundle_array(F.col("doc")), "bundle_index", "bundle")
    return bundles.where(jb.is_object(F.col("bundle")))


def body_entries(objects: DataFrame) -> DataFrame:
    """One row per element of each ``entry`` array in the ``.json`` bodies of ``objects``, which may
    have any size: ``content`` gives way to ``bundle_index, entry_index, entry``."""
    keep = [c for c in objects.columns if c != "content"]
    lists = jb.with_entry_lists(objects.where(is_json_key("object_key")))
    bundles = jb.with_elements(lists, keep, "entry_lists", "bundle_index", "entries")
    return jb.with_elements(bundles, [*keep, "bundle_index"], "entries", "entry_index", "entry")


def explode_entries(bundles: DataFrame) -> DataFrame:
    """One row per element of each bundle's ``entry`` array, null elements included.

    A missing, null or non-array ``entry`` gives no rows.
    """
    keep = [c for c in bundles.columns if c != "bundle"]
    return jb.with_elements(bundles, keep, jb.entry_array(F.col("bundle")), "entry_index", "entry")


def project_resources(entries: DataFrame, entry: Column | None = None) -> DataFrame:
    """Resource type, id and narrative of each entry, as real nulls when missing.

    A numeric id gives its digits; strings are kept exactly after JSON unescaping.
    """
    e = entry if entry is not None else F.col("entry")
    keep = [c for c in entries.columns if c != "entry"]
    return entries.select(
        *keep,
        jb.v_string(e, "$.resource.resourceType").alias("resource_type"),
        jb.v_id(e, "$.resource.id").alias("resource_id"),
        jb.v_string(e, "$.resource.text.div").alias("text_div"),
    )


def fill_missing(df: DataFrame, token: str | None = NULL_TOKEN) -> DataFrame:
    """Replace nulls in string columns with ``token`` (the four letters ``null`` by default).

    Empty strings and non-string columns are unchanged; ``token=None`` keeps real nulls.
    """
    return df if token is None else df.na.fill(token)


def lineage_rows(objects: DataFrame) -> DataFrame:
    """Flat rows of every readable version of every ``.json`` key, with their lineage:
    ``object_id, object_key, uploaded_at, bundle_index, entry_index, resource_type,
    resource_id, text_div`` (real nulls)."""
    return project_resources(body_entries(objects)).select(
        "object_id",
        "object_key",
        "uploaded_at",
        F.col("bundle_index").cast("int"),
        F.col("entry_index").cast("int"),
        "resource_type",
        "resource_id",
        "text_div",
    )


def flatten_with_lineage(objects: DataFrame) -> DataFrame:
    """Flat rows of current ``.json`` objects, keeping the file and positions of each row."""
    return from_current(objects, lineage_rows).select(
        "object_key",
        "object_id",
        "bundle_index",
        "entry_index",
        "resource_type",
        "resource_id",
        "text_div",
    )


def to_flat_table(rows: DataFrame) -> DataFrame:
    """The analysts' three-column table: ``ResourceType, ResourceID, TextDiv``, nulls as text."""
    sources = ("resource_type", "resource_id", "text_div")
    return fill_missing(rows.select(*[F.col(c).alias(name) for c, name in zip(sources, FLAT_COLUMNS)]))


def flatten_objects(objects: DataFrame) -> DataFrame:
    """The flagship transform over an object store: current ``.json`` objects to flat rows.

    Malformed bodies yield nothing; every entry element gives one row; missing values are the
    text ``null``; duplicates are kept (the result is a bag).
    """
    return to_flat_table(from_current(objects, lineage_rows))


def bundle_stats(objects: DataFrame) -> DataFrame:
    """One row per bundle of each readable current ``.json`` file: id, type and entry counts."""
    bundles = from_current(objects, lambda versions: explode_bundles(parsed_bodies(versions)))
    entries = jb.entry_array(F.col("bundle"))

    def resource_type_of(e: Column) -> Column:
        return jb.v_strict_string(e, "$.resource.resourceType")

    def lacks_resource(e: Column) -> Column:
        resource = F.try_variant_get(e, "$.resource", "variant")
        return resource.isNull() | F.is_variant_null(resource)

    types = F.transform(F.coalesce(entries, F.array().cast("array<variant>")), resource_type_of)
    return bundles.select(
        "object_key",
        F.col("bundle_index").cast("int"),
        jb.v_strict_string(F.col("bundle"), "$.id").alias("bundle_id"),
        jb.v_strict_string(F.col("bundle"), "$.type").alias("bundle_type"),
        F.coalesce(F.size(entries), F.lit(0)).cast("bigint").alias("n_entries"),
        F.coalesce(F.size(F.filter(entries, lacks_resource)), F.lit(0)).cast("bigint").alias("n_no_resource"),
        F.size(F.filter(types, lambda t: t == "Patient")).cast("bigint").alias("n_patients"),
        F.size(F.array_distinct(F.filter(types, lambda t: t.isNotNull()))).cast("bigint").alias("n_types"),
    )


def quarantine_reasons(objects: DataFrame) -> DataFrame:
    """Current ``.json`` files the flatten step cannot read, with the first reason that applies:
    ``bad_encoding``, ``empty`` (blank after one byte-order mark), ``malformed`` (not exactly
    one standard JSON value) or ``not_a_bundle`` (neither an object nor an array)."""

    def reasons(versions: DataFrame) -> DataFrame:
        src = jb.accept_repeated_keys(versions).where(is_json_key("object_key"))
        raw = jb.body_text("content")
        text = jb.without_bom(raw)
        doc = jb.json_value(text)
        reason = (
            F.when(~F.is_valid_utf8(raw), F.lit("bad_encoding"))
            .when(jb.is_blank(text), F.lit("empty"))
            .when(~jb.single_json_value(text), F.lit("malformed"))
            .when(
                doc.isNotNull() & ~jb.is_object(doc) & F.try_variant_get(doc, "$", "array<variant>").isNull(),
                F.lit("not_a_bundle"),
            )
        )
        return src.select("object_key", "object_id", reason.alias("reason"), "size_bytes", "uploaded_at")

    return from_current(objects, reasons).where(F.col("reason").isNotNull())


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``n_rows``: a partial and final count, duplicates included."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """Up to ``n`` rows for a quick look; with ``order_by`` the same rows every time."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
