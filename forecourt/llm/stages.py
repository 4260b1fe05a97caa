"""Pipeline stages that transform raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory containing the `documents` and
`labels` tables used to train its model. All stages except the last preserve the input columns, regardless of their
names. Empty input produces empty output, and long texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.jobs import (
    PACKING_VOCABULARY,
    prepare_for_python_udf,
    read_corpus_table,
)
from forecourt.llm.language import fit_language_profiles, identify_languages
from forecourt.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from forecourt.llm.packing import pack_pieces_in_place
from forecourt.llm.pieces import cut_into_pieces
from forecourt.llm.secret_samples import generate_labelled_tokens
from forecourt.llm.secrets import find_secrets, fit_secret_model, redacted
from forecourt.llm.toxicity import fit_toxicity, score_toxicity
from forecourt.llm.vocabularies import vocabulary_path

MIN_LANGUAGE_SCORE = 0.2
MAX_TOXICITY = 0.5


def _wrap_row_as_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a `doc` struct, so that operators cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("doc"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or matches none of the corpus languages.

    A document's existing `lang` value is ignored and left unchanged. Long texts are scored on all their n-grams,
    the `MIN_LANGUAGE_SCORE` threshold is inclusive, and duplicate rows are kept or dropped together. If the corpus
    has no language labels, only documents without letters are dropped.
    """
    profiles = fit_language_profiles(
        prepare_for_python_udf(read_corpus_table(spark, data_dir, "documents"))
    )
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_languages(
        _wrap_row_as_struct(prepare_for_python_udf(docs)), profiles
    )
    return scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that have a significant toxic passage and a score of `MAX_TOXICITY` or more.

    Texts without such a passage, including null and empty texts, are kept regardless of score. Long texts are
    scanned in full. Duplicate rows are kept or dropped together.
    """
    model = fit_toxicity(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )
    scored_df = score_toxicity(_wrap_row_as_struct(prepare_for_python_udf(docs)), model)
    return scored_df.where(
        (F.col("score") < MAX_TOXICITY) | (F.size("passages") == 0)
    ).select("doc.*")


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest `doc_id` in each near-duplicate group and one row per id.

    Documents with null or blank text, or a null id, are never treated as near duplicates and are kept. Long texts
    are compared on all their shingles, and the similarity threshold of 0.75 is inclusive.
    """
    return drop_near_duplicates(
        docs, group_near_duplicates(prepare_for_python_udf(docs))
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, and update `n_chars` on redacted rows if the column exists.

    All rows are kept, including duplicates. Texts without secrets, including null and empty texts, are unchanged.
    Long texts are scanned in full. Overlapping or adjacent secrets are merged into one placeholder.
    """
    model = fit_secret_model(
        generate_labelled_tokens(read_corpus_table(spark, data_dir, "documents"))
    )
    scanned_df = find_secrets(_wrap_row_as_struct(docs), model).withColumn(
        "text", redacted(F.col("text"), F.col("secrets"))
    )
    redacted_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_doc = redacted_doc.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return scanned_df.select(
        F.inline(
            F.array(F.when(F.size("secrets") > 0, redacted_doc).otherwise(F.col("doc")))
        )
    )


def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenise every row, including null and empty texts, and pack the pieces into 2048-token sequences.

    Returns one row per piece with `doc_id`, `piece`, `start`, `length`, `ids_crc32`, `sequence_id`, `offset` and
    `ids`. Long texts are split into as many pieces as needed, duplicate rows are packed separately, and pieces of
    equal length are placed in input order. The vocabulary is loaded from TOKENIZER_DIR.
    """
    packed_df = pack_pieces_in_place(
        cut_into_pieces(
            prepare_for_python_udf(docs), vocabulary_path(PACKING_VOCABULARY)
        )
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )
