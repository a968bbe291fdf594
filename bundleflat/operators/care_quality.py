"""Quality reports on care and on measured values: returns to hospital and implausible observations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflat.functions.instants import utc_date
from bundleflat.functions.paths import sender_code_of
from bundleflat.operators.ordered import position_and_previous
from bundleflat.session import cut_lineage

RETURN_DAYS = 30
# Scales the median absolute deviation to a standard deviation where values are normal.
DEVIATION_SCALE = 0.6745
SCORE_LIMIT = 3.5


def inpatient_returns(latest: DataFrame, persons: DataFrame) -> DataFrame:
    """Discharges per sender and month, and how many were followed by another stay of the same person
    that started later than the discharge and within 30 days.

    Time is cut into spans of 30 days.  A return starts in the span of its discharge, where the
    person's last start decides, or in the next one, where the first start does; so a person with very
    many stays costs two rows a span and never a comparison of all pairs.  The second last and second
    first starts are kept too, for stays that would otherwise be their own return.
    """
    stays = cut_lineage(
        latest.where(
            (F.col("resource_type") == "Encounter")
            & (F.col("class_code") == "inpatient")
            & ~F.col("status").eqNullSafe("cancelled")
            & F.col("start_at").isNotNull()
        )
        .select(F.col("resource_id").alias("stay_id"), "patient_id", "object_key", "start_at", "end_at")
        .join(persons.select("patient_id", "person_id"), "patient_id"),
        "stays",
    )
    span_micros = RETURN_DAYS * 24 * 3600 * 1_000_000

    def span(column: str):
        return F.floor(F.unix_micros(column) / F.lit(span_micros)).cast("bigint")

    starts = stays.select("person_id", span("start_at").alias("span"), F.struct("start_at", "stay_id").alias("s"))
    ends = starts.groupBy("person_id", "span").agg(F.max("s").alias("last"), F.min("s").alias("first"))
    edges = (
        starts.join(ends, ["person_id", "span"])
        .groupBy("person_id", "span")
        .agg(
            F.max("last").alias("last"),
            F.max(F.when(F.col("s") < F.col("last"), F.col("s"))).alias("last_but_one"),
            F.min("first").alias("first"),
            F.min(F.when(F.col("s") > F.col("first"), F.col("s"))).alias("first_but_one"),
        )
    )
    discharges = stays.where(F.col("end_at").isNotNull()).withColumn("span", span("end_at"))

    def other(outer: str, inner: str):
        """The start at the edge of a span that belongs to another stay than the discharge's."""
        return F.when(F.col(f"{outer}.stay_id") == F.col("stay_id"), F.col(f"{inner}.start_at")).otherwise(
            F.col(f"{outer}.start_at")
        )

    same = edges.select("person_id", "span", "last", "last_but_one")
    following = edges.select("person_id", (F.col("span") - 1).alias("span"), "first", "first_but_one")
    found = discharges.join(same, ["person_id", "span"], "left").join(following, ["person_id", "span"], "left")
    limit = F.timestamp_micros(F.unix_micros("end_at") + span_micros)
    returned = (other("last", "last_but_one") > F.col("end_at")) | (other("first", "first_but_one") <= limit)
    return found.groupBy(
        sender_code_of("object_key").alias("sender_code"), F.trunc(utc_date("end_at"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n_discharges"), F.count_if(returned).alias("n_returned"))


def exact_medians(rows: DataFrame, group: Sequence[str], value: str, key: str) -> DataFrame:
    """``group`` and ``median``: the middle value, or the mean of the two middle ones.

    Rows are ordered in slices, so a group may hold any share of them.  ``key`` makes rows distinct.
    """
    placed = position_and_previous(rows.select(*group, value, key), group, [value, key], [value])
    sizes = placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n"))
    middle = F.col("seq").isin(F.expr("(n + 1) div 2"), F.expr("n div 2 + 1"))
    return _join_group(placed, sizes, group).where(middle).groupBy(*group).agg(F.avg(value).alias("median"))


def _join_group(rows: DataFrame, per_group: DataFrame, group: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of their group, where a null is a value like any other."""
    named = per_group.withColumnsRenamed({c: f"_of_{c}" for c in group})
    on = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]
    return rows.join(named, on).drop(*[f"_of_{c}" for c in group])


def implausible_observations(observations: DataFrame) -> DataFrame:
    """Observations far from the median of their code and unit, measured in median absolute deviations.

    Where more than half of a group's values are equal that deviation is 0; every other value is then
    listed, with a null score.
    """
    group = ["code", "unit"]
    values = cut_lineage(
        observations.where(F.col("code").isNotNull() & F.col("value").isNotNull()).select(
            "observation_id", "patient_id", "code", "unit", "value"
        ),
        "values",
    )
    medians = exact_medians(values, group, "value", "observation_id").withColumnRenamed("median", "median_value")
    away = cut_lineage(
        _join_group(values, medians, group).withColumn("away", F.abs(F.col("value") - F.col("median_value"))), "deviations"
    )
    spreads = exact_medians(away, group, "away", "observation_id").withColumnRenamed("median", "spread")
    score = F.when(F.col("spread") > 0, F.lit(DEVIATION_SCALE) * (F.col("value") - F.col("median_value")) / F.col("spread"))
    scored = _join_group(away, spreads, group).withColumn("score", score)
    return scored.where(
        (F.abs("score") > SCORE_LIMIT) | ((F.col("spread") == 0) & (F.col("away") > 0))
    ).select("observation_id", "patient_id", "code", "unit", "value", "median_value", "score")
