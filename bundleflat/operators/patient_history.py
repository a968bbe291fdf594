"""What was known of each patient at any time, from all deliveries and not only the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bundleflat.functions.instants import parse_date
from bundleflat.operators.ordered import position_and_previous

DETAILS = ["family", "given", "gender", "birth_date", "national_id"]
DELIVERY_ORDER = ["uploaded_at", "object_id", "bundle_index", "entry_index"]


def patient_detail_history(occurrences: DataFrame) -> DataFrame:
    """One row per period in which a patient's details stayed the same.

    ``occurrences`` are typed occurrences of all versions.  Details that return to earlier values
    start a new period, and a repeated delivery only adds to ``n_deliveries``.  Deliveries are ordered
    in slices, so a patient may have any number of them.
    """
    deliveries = occurrences.where(F.col("resource_type") == "Patient").select(
        F.col("resource_id").alias("patient_id"), *DELIVERY_ORDER, parse_date(F.col("birth_text")).alias("birth_date"),
        *[c for c in DETAILS if c != "birth_date"],
    )
    placed = position_and_previous(deliveries, ["patient_id"], DELIVERY_ORDER, DETAILS).withColumnRenamed("seq", "place")
    same = F.lit(True)
    for c in DETAILS:
        same = same & F.col(c).eqNullSafe(F.col(f"prev_{c}"))
    starts = placed.where((F.col("place") == 1) | ~same).select(
        "patient_id", *DETAILS, F.col("uploaded_at").alias("valid_from"), "place", (-F.col("place")).alias("from_end")
    )
    # In reverse order the previous row is the next period.
    periods = position_and_previous(starts, ["patient_id"], ["from_end"], ["valid_from", "place"])
    totals = placed.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    counts = starts.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n_periods"))
    return periods.join(totals.join(counts, "patient_id"), "patient_id").select(
        "patient_id",
        (F.col("n_periods") - F.col("seq") + 1).cast("int").alias("seq"),
        *DETAILS,
        "valid_from",
        F.col("prev_valid_from").alias("valid_to"),
        (F.coalesce("prev_place", F.col("n") + 1) - F.col("place")).cast("bigint").alias("n_deliveries"),
    )
