"""Build packed training sequences from raw documents: `python corpus_pipeline.py run --data FOLDER --out FOLDER`."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.cli import main
from forecourt.llm import stages
from forecourt.llm.runs import run_stages

STAGES = [
    ("language", stages.keep_known_languages),
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_per_group),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Filter, deduplicate, redact and pack the documents in a data directory.

    If an output directory is given, each stage is checkpointed there so an interrupted run can resume.
    """
    return run_stages(spark, sf_dir, STAGES, out_dir)


if __name__ == "__main__":
    main(jobs={"run": run}, program="corpus_pipeline.py")
