"""Reports over the typed clinical tables: counts, distributions, timelines and rankings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bundleflat.functions.instants import hours_between, utc_date
from bundleflat.operators.ordered import position_and_previous


def observation_code_stats(observations: DataFrame) -> DataFrame:
    return (
        observations.where(F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("n_observations"),
            F.count("value").alias("n_numeric"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
        .select(
            "code",
            F.col("n_observations").cast("bigint"),
            F.col("n_numeric").cast("bigint"),
            F.col("mean_value").cast("double"),
            F.when(F.col("n_numeric") >= 2, F.col("stddev_value")).cast("double").alias("stddev_value"),
            F.col("min_value").cast("double"),
            F.col("max_value").cast("double"),
        )
    )


def encounter_duration_by_class(encounters: DataFrame) -> DataFrame:
    return encounters.groupBy("class_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_encounters"),
        F.count("duration_minutes").cast("bigint").alias("n_with_duration"),
        F.avg("duration_minutes").cast("double").alias("avg_minutes"),
        F.max("duration_minutes").cast("double").alias("max_minutes"),
        F.count_if(F.col("status") == "in-progress").cast("bigint").alias("n_open"),
    )


def condition_prevalence(events: DataFrame) -> DataFrame:
    return (
        events.where((F.col("resource_type") == "Condition") & F.col("code").isNotNull())
        .groupBy("code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_conditions"),
            F.count_distinct("patient_id").cast("bigint").alias("n_patients"),
            F.count_if(F.col("status") == "active").cast("bigint").alias("n_active"),
        )
    )


def patients_by_age_band(patients: DataFrame, as_of: dt.date = dt.date(2026, 12, 1)) -> DataFrame:
    """Patients per ten-year age band and gender; age in whole years on ``as_of``."""
    b = F.col("birth_date")
    ref = F.lit(as_of)
    before_birthday = (F.month(ref) < F.month(b)) | ((F.month(ref) == F.month(b)) & (F.dayofmonth(ref) < F.dayofmonth(b)))
    age = F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    band = (F.floor(age / 10) * 10).cast("int")
    return (
        patients.select(F.when(b.isNotNull(), band).alias("age_band"), "gender")
        .groupBy("age_band", "gender")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_patients"))
    )


def top_medications_per_sender(events: DataFrame, patients: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most requested medication codes per sender of the patient.

    Counting is a partial aggregate per (sender, code); only the counted pairs are ranked.
    """
    meds = events.where((F.col("resource_type") == "MedicationRequest") & F.col("code").isNotNull()).select(
        "patient_id", "code"
    )
    counted = (
        meds.join(patients.select("patient_id", "sender_code"), "patient_id")
        .groupBy("sender_code", "code")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    w = Window.partitionBy("sender_code").orderBy(F.col("n_requests").desc(), F.col("code").asc())
    return (
        counted.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("sender_code", F.col("rank").cast("int"), "code", F.col("n_requests").cast("bigint"))
    )


def daily_observation_counts(observations: DataFrame) -> DataFrame:
    return (
        observations.where(F.col("effective_at").isNotNull() & F.col("code").isNotNull())
        .groupBy(utc_date("effective_at").alias("day"), "code")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_observations"),
            F.count_distinct("patient_id").cast("bigint").alias("n_patients"),
            F.count("value").cast("bigint").alias("n_numeric"),
        )
    )


def patient_summary(patients: DataFrame, encounters: DataFrame, observations: DataFrame, events: DataFrame) -> DataFrame:
    """One row per patient with encounter, observation and active-condition counts.

    Each side is aggregated per patient before the joins, so hot patients are combined
    map-side and the joins meet one row per patient.
    """
    enc = encounters.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.min("start_at").alias("first_encounter_at"),
        F.max("start_at").alias("last_encounter_at"),
    )
    obs = observations.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n_observations")
    )
    cond = (
        events.where((F.col("resource_type") == "Condition") & (F.col("status") == "active"))
        .where(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n_active_conditions"))
    )
    out = patients.select("patient_id").join(enc, "patient_id", "left").join(obs, "patient_id", "left").join(
        cond, "patient_id", "left"
    )
    return out.select(
        "patient_id",
        F.coalesce("n_encounters", F.lit(0)).cast("bigint").alias("n_encounters"),
        F.coalesce("n_observations", F.lit(0)).cast("bigint").alias("n_observations"),
        F.coalesce("n_active_conditions", F.lit(0)).cast("bigint").alias("n_active_conditions"),
        "first_encounter_at",
        "last_encounter_at",
    )


def latest_observation_per_patient_code(observations: DataFrame) -> DataFrame:
    """The most recent observation of each (patient, code): greatest ``effective_at`` (null
    lowest), ties by the greatest ``observation_id``; a partial aggregate."""
    obs = observations.where(F.col("patient_id").isNotNull() & F.col("code").isNotNull())
    g = obs.groupBy("patient_id", "code").agg(
        F.max(F.struct("effective_at", "observation_id", "value", "unit")).alias("m"),
        F.count(F.lit(1)).alias("n_observations"),
    )
    return g.select(
        "patient_id",
        "code",
        F.col("m.observation_id").alias("observation_id"),
        F.col("m.effective_at").alias("effective_at"),
        F.col("m.value").alias("value"),
        F.col("m.unit").alias("unit"),
        F.col("n_observations").cast("bigint"),
    )


def patient_encounter_timeline(encounters: DataFrame) -> DataFrame:
    """Each patient's encounters in time order with sequence number and gap.

    Ordering uses range-partitioned slices stitched at their edges, so a patient with a very
    long history is spread over several tasks instead of being sorted in one.
    """
    enc = encounters.where(F.col("patient_id").isNotNull() & F.col("start_at").isNotNull()).select(
        "patient_id", "encounter_id", "start_at"
    )
    steps = position_and_previous(enc, ["patient_id"], ["start_at", "encounter_id"], ["encounter_id", "start_at"])
    return steps.select(
        "patient_id",
        "encounter_id",
        "start_at",
        "seq",
        F.col("prev_encounter_id").alias("prev_encounter_id"),
        hours_between(F.col("start_at"), F.col("prev_start_at")).alias("gap_hours"),
    )


def observation_value_changes(observations: DataFrame) -> DataFrame:
    """Change of each numeric observation from the same patient's previous value of the same
    code; ordered in range-partitioned slices, so a busy (patient, code) is not one task."""
    obs = observations.where(
        F.col("patient_id").isNotNull()
        & F.col("code").isNotNull()
        & F.col("effective_at").isNotNull()
        & F.col("value").isNotNull()
    ).select("observation_id", "patient_id", "code", "effective_at", "value")
    steps = position_and_previous(obs, ["patient_id", "code"], ["effective_at", "observation_id"], ["value", "effective_at"])
    return steps.select(
        "observation_id",
        "patient_id",
        "code",
        "effective_at",
        "value",
        F.col("prev_value"),
        (F.col("value") - F.col("prev_value")).alias("delta"),
        hours_between(F.col("effective_at"), F.col("prev_effective_at")).alias("hours_since_prev"),
    )


def encounter_observation_counts(encounters: DataFrame, observations: DataFrame) -> DataFrame:
    per_enc = (
        observations.where(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(F.count(F.lit(1)).alias("n_observations"), F.count_distinct("code").alias("n_codes"))
    )
    return encounters.select("encounter_id", "class_code").join(per_enc, "encounter_id", "left").select(
        "encounter_id",
        "class_code",
        F.coalesce("n_observations", F.lit(0)).cast("bigint").alias("n_observations"),
        F.coalesce("n_codes", F.lit(0)).cast("bigint").alias("n_codes"),
    )


def approx_distinct_patients_per_sender(occurrences: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct Patient ids per sender (HyperLogLog++, relative error ``rsd``) and
    the exact number of Patient occurrences."""
    pats = occurrences.where(F.col("resource_type") == "Patient").select(
        F.get(F.split("object_key", "/"), 1).alias("sender_code"), "resource_id"
    )
    return (
        pats.where(F.col("sender_code").isNotNull())
        .groupBy("sender_code")
        .agg(
            F.approx_count_distinct("resource_id", rsd).cast("bigint").alias("est_patients"),
            F.count(F.lit(1)).cast("bigint").alias("n_occurrences"),
        )
    )


def approx_observation_value_quantiles(observations: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of numeric values per code.

    ``percentile_approx`` keeps a bounded sketch per code and merges partial sketches, so a
    code with very many values does not need its values in one place; its rank error is at
    most ``1 / accuracy`` of the count.
    """
    obs = observations.where(F.col("code").isNotNull() & F.col("value").isNotNull())
    q = obs.groupBy("code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_values"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "code",
        "n_values",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )
