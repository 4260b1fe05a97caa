"""Jobs that apply the corpus operators to the tables in a data directory.

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic), `pages` (page_id, url,
html) and `embeddings` (vec_id, embedding, label), each as `<name>.parquet`. A job requires only the tables it reads.
Jobs that train a model hold out some documents so that their output can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.byte_pairs import encode_texts
from forecourt.llm.extraction import extract_main_text, fit_extractor
from forecourt.llm.language import fit_language_profiles, identify_languages
from forecourt.llm.layouts import generate_synthetic_pages
from forecourt.llm.near_duplicates import group_near_duplicates
from forecourt.llm.negatives import mine_hard_negatives
from forecourt.llm.packing import pack_pieces
from forecourt.llm.pieces import cut_into_pieces
from forecourt.llm.quality import fit_quality, score_quality
from forecourt.llm.repetitions import find_periodic_runs
from forecourt.llm.search import top_inner_products
from forecourt.llm.secret_samples import generate_labelled_tokens
from forecourt.llm.secrets import PATTERNS, find_secrets, fit_secret_model
from forecourt.llm.similar_vectors import link_similar_vectors
from forecourt.llm.token_files import read_token_files, write_token_files
from forecourt.llm.toxicity import fit_toxicity, score_toxicity
from forecourt.llm.vocabularies import vocabulary_path
from forecourt.session import limit_arrow_batch_size
from forecourt.sources.tables import repartition_if_small
from forecourt.sources.workspace import resolve_output_dir

__all__ = [
    "toxicity_scores",
    "document_languages",
    "packed_pieces",
    "quality_scores",
    "near_duplicate_documents",
    "main_texts",
    "nearest_embeddings",
    "near_duplicate_embeddings",
    "secret_spans",
    "token_round_trips",
    "token_files",
    "hard_negatives",
    "collapsed_repetitions",
]

PACKING_VOCABULARY = "byte_bpe_50k.json"
ENCODING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def prepare_for_python_udf(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores and cap the Arrow batch size unless the session already sets one."""
    limit_arrow_batch_size(df.sparkSession)
    return repartition_if_small(df)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold (CRC32 modulo `n_folds`); false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.5,
    max_training_rows: int = 20_000,
) -> DataFrame:
    """Score every document for toxicity and return its toxic passages.

    The model is trained on up to `max_training_rows` labelled documents; a fifth of all documents is held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity(docs, labels, max_training_rows=max_training_rows)
    return _select_predictions(
        score_toxicity(prepare_for_python_udf(docs), model),
        held_out,
        threshold,
        "passages",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document from its text.

    The profiles are fitted using `lang` as the label; a quarter of all documents is held out.
    """
    docs = prepare_for_python_udf(read_corpus_table(spark, data_dir, "documents"))
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, fit_language_profiles(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
) -> DataFrame:
    """Pack document chunks into training sequences, returning each chunk's position and a checksum of its token ids."""
    docs = prepare_for_python_udf(read_corpus_table(spark, data_dir, "documents"))
    chunks = cut_into_pieces(
        docs, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), capacity=capacity
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=capacity
    )


def quality_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.7,
    max_training_rows: int = 4_000,
) -> DataFrame:
    """Score every document for quality.

    The model is trained on up to `max_training_rows` labelled documents; a quarter of all documents is held out.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = fit_quality(docs, labels, max_training_rows=max_training_rows)
    return _select_predictions(
        score_quality(prepare_for_python_udf(docs), model), held_out, threshold
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.75
) -> DataFrame:
    """Group documents that share most of their five-word shingles, and mark the smallest id in each group as `kept`."""
    docs = prepare_for_python_udf(read_corpus_table(spark, data_dir, "documents"))
    return group_near_duplicates(docs, threshold=threshold).drop("n_rows")


def main_texts(
    spark: SparkSession, data_dir: str, *, n_training_pages: int = 1000
) -> DataFrame:
    """Extract the main content of every web page.

    The model is trained on `n_training_pages` synthetic pages: random layouts filled with text from sampled pages.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    model = fit_extractor(generate_synthetic_pages(pages, n_pages=n_training_pages))
    extracted = extract_main_text(prepare_for_python_udf(pages), model)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact nearest neighbours by inner product for embeddings whose id is a multiple of `query_every`.

    Each component x is quantized to floor(`scale` * x), so scores are integers and reproducible across machines.
    Vectors that are null or have a null or non-finite component are excluded.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.where(F.col("vec_id") % query_every == 0), embeddings, k, scale=scale
    )


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity, and mark the first of each group as `kept`."""
    return link_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offsets of secrets in each document without exposing their values.

    `spans` lists every detection as kind:start:end. The counts and `base_sha256` cover only fixed-pattern matches,
    which are independent of the trained model. Those spans cover the full match: an assignment starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_corpus_table(spark, data_dir, "documents")
    return find_secrets(
        docs, fit_secret_model(generate_labelled_tokens(docs)), whole_matches=True
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report its token count with digests of the ids and the decoded bytes."""
    docs = prepare_for_python_udf(read_corpus_table(spark, data_dir, "documents"))
    encoded = encode_texts(
        docs, vocabulary_path(ENCODING_VOCABULARY, tokenizer_dir), round_trip=True
    )
    digests = (F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def token_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token ids to compressed files under `tokens`, then read them back and return a summary per document."""
    docs = prepare_for_python_udf(read_corpus_table(spark, data_dir, "documents"))
    path = f"{resolve_output_dir(spark, out_dir)}/tokens"
    write_token_files(
        docs, path, vocabulary_path(PACKING_VOCABULARY, tokenizer_dir), end_id=end_id
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def hard_negatives(
    spark: SparkSession,
    data_dir: str,
    *,
    anchor_every: int = 100,
    n_positives: int = 5,
    n_negatives: int = 10,
) -> DataFrame:
    """Mine (anchor, positive, hard negative) triplets for embeddings whose id is a multiple of `anchor_every`."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    is_anchor = F.col("vec_id") % anchor_every == 0
    return mine_hard_negatives(
        embeddings, is_anchor, n_positives=n_positives, n_negatives=n_negatives
    )


def collapsed_repetitions(
    spark: SparkSession, data_dir: str, *, min_length: int = 6, min_repeats: int = 4
) -> DataFrame:
    """Return each document's runs of repeated words, and its text with each run collapsed to one occurrence."""
    docs = prepare_for_python_udf(read_corpus_table(spark, data_dir, "documents"))
    docs_with_runs = find_periodic_runs(
        docs, min_length=min_length, min_repeats=min_repeats
    )
    return docs_with_runs.select("doc_id", "n_words", "runs", "collapsed")
