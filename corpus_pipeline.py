"""From raw documents to a tokenised training corpus.

Toxic documents go first, then all but one of each group of near-duplicates, then documents that
repeat benchmark items; what is left is encoded.  Each stage works on the written result of the
one before, so a lost executor costs at most the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bundleflat.llm.byte_bpe import encode_and_decode
from bundleflat.llm.decontamination import remove_contaminated
from bundleflat.llm.simhash_dedup import keep_one_of_each
from bundleflat.llm.toxicity import drop_toxic
from bundleflat.session import cut_lineage


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``token_ids``; ``text`` is what they decode to, and null where it was."""
    return encode_and_decode(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated_documents),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the ``documents`` table of a folder that also holds ``labels`` and ``benchmark``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
