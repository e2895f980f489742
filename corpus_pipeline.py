"""Turn raw documents into packed training sequences: filter, deduplicate, mask secrets, pack."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.llm import stages

STAGES: list[tuple[str, stages.Stage]] = [
    ("quality_rules", stages.keep_good_documents),
    ("minhash_near_dedup", stages.keep_one_of_each_group),
    ("substring_dedup", stages.cut_repeated_passages),
    ("secret_scan", stages.mask_live_secrets),
    ("best_fit_packing", stages.pack_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, (stage for _, stage in STAGES), sf_dir)
