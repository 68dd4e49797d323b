"""Five-stage pipeline that builds a training mixture from raw documents.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve the input columns. Cheap filters run first to reduce the input to the
expensive PII tagger, and mixing runs last so that its weights apply to the final text.

Null and empty texts are dropped in the first stage, and duplicate rows in the second. Nulls in
other columns pass through, as do extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.mixing import sample_mixture, with_mixing_rates
from tillbook.llm.pii import default_tagger, mask_pii
from tillbook.llm.quality_rules import filter_by_quality
from tillbook.llm.queries import LANGUAGE_MIXTURE
from tillbook.llm.tables import load_corpus
from tillbook.sources.workspace import ScratchDir, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Apply the quality rules to drop short, repetitive and anomalous documents."""
    return filter_by_quality(docs, load_corpus(spark, data_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, load_corpus(spark, data_dir, "benchmark"))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    return mask_pii(docs, default_tagger()).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero or more times to match the target language weights."""
    labelled_df = docs.select("text", col("lang").alias("domain"))
    return sample_mixture(with_mixing_rates(docs, labelled_df, LANGUAGE_MIXTURE)).drop(
        "posteriors"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mixture from the documents in ``sf_dir``, materializing each stage."""
    *upstream_stages, (final_name, final_stage) = STAGES
    docs = load_corpus(spark, sf_dir, "documents")
    staged_df = None
    with ScratchDir(spark, "pipeline") as scratch:
        for _, stage in upstream_stages:
            docs = staged_df = scratch.stage(
                stage(spark, docs, sf_dir), instead_of=staged_df
            )
        return materialize(final_stage(spark, docs, sf_dir), final_name)
