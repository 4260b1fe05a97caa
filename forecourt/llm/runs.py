"""Run pipeline stages sequentially, with each stage reading the previous stage's output."""

import logging
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm.jobs import read_corpus_table
from forecourt.sources import files
from forecourt.sources.workspace import materialize

log = logging.getLogger(__name__)

INPUT_TABLES = ("documents", "labels")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Iterable[tuple[str, Stage]],
    out_dir: str | None = None,
) -> DataFrame:
    """Apply named stages to the `documents` table in `data_dir`, materializing each result as Parquet.

    Without `out_dir`, results are kept in the shared directory until the application ends. With it, they are
    checkpointed under `stages`, and `stages.json` lists each path and row count. A rerun then resumes after the
    last completed stage, unless the input files have changed. Checkpoints are keyed by stage name and input,
    so rename a stage to recompute it and all downstream stages.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    if out_dir is not None:
        return _run_with_checkpoints(docs, data_dir, stages, out_dir)
    for _, stage in stages:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _run_with_checkpoints(
    docs: DataFrame, data_dir: str, stages: Iterable[tuple[str, Stage]], out_dir: str
) -> DataFrame:
    """Write each stage attempt to a new directory and commit it with a marker file, so no table is overwritten."""
    spark = docs.sparkSession
    paths = [f"{data_dir}/{name}.parquet" for name in INPUT_TABLES]
    version = files.compute_fingerprint(
        spark, [path for path in paths if files.exists(spark, path)]
    )
    report = [{"stage": "input", "path": paths[0], "n_rows": docs.count()}]
    for name, stage in stages:
        stage_dir = f"{out_dir}/stages/{name}"
        commit_marker = f"{stage_dir}/from-{version}.json"
        if not files.exists(spark, commit_marker):
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, data_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            files.publish_json(spark, commit_marker, attempt_id)
        version = files.read_json(spark, commit_marker)
        docs = spark.read.parquet(f"{stage_dir}/{version}")
        report.append(
            {"stage": name, "path": f"{stage_dir}/{version}", "n_rows": docs.count()}
        )
        files.write_json(spark, f"{out_dir}/stages.json", report)
        log.info("stage %(stage)s has %(n_rows)d rows in %(path)s", report[-1])
    return docs
