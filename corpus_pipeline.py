"""Build a deduplicated, balanced and tokenized training sample from raw documents.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except the
last returns rows of `documents` with the same columns, including any extra columns regardless of name. Texts are
never truncated, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode_texts
from ledgerloom.llm.exact_dedup import drop_exact_duplicates
from ledgerloom.llm.language_id import (
    UNDETERMINED,
    fit_language_id_model,
    identify_languages,
)
from ledgerloom.llm.mixing import sample_to_targets
from ledgerloom.llm.near_dedup import drop_near_duplicates
from ledgerloom.llm.queries import (
    MIXTURE_TARGETS,
    MIXTURE_FRACTION,
    get_default_tokenizer_path,
    default_topic,
    read_documents,
)
from ledgerloom.operators.materialize import write_scratch_table


def _wrap_original_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Wrap each row in an `original` struct so that columns added by an operator cannot overwrite input columns."""
    return docs.select(F.struct("*").alias("original"), *columns)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is undetermined or ambiguous, and set `lang` to the prediction.

    The model is trained on rows that have a `lang`; if there are none, all rows are dropped. Texts that are null,
    empty or contain no letters are dropped, as are tied predictions. Other nulls and duplicate rows have no effect.
    """
    predictions = identify_languages(
        _wrap_original_rows(docs, "text"), fit_language_id_model(docs)
    )
    identified = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    )
    return identified.select(
        F.col("original").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text counts as empty, and null ids rank last."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts that share 80% of their five-word shingles and keep the smallest id in each cluster.

    Rows with no words or no id are kept. Rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a sample balanced by source, language and topic.

    A null source or language is treated as its own label, and a null text has no tokens. Rows with the same id,
    including null, get the same sampling draw.
    """
    labelled = _wrap_original_rows(docs, "doc_id", "text", "source", "lang").withColumn(
        "topic", default_topic()
    )
    return (
        sample_to_targets(labelled, MIXTURE_TARGETS, MIXTURE_FRACTION)
        .filter("kept")
        .select("original.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's labels, `token_ids`, `n_tokens` and the SHA-256 digest of its decoded text.

    Every row is kept, null labels pass through, and a null or empty text has no tokens.
    """
    encoded = encode_texts(
        docs,
        get_default_tokenizer_path(),
        carry=("doc_id", "source", "lang"),
        with_decoded=True,
    )
    derived_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(derived_cols).drop("decoded")


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to the shared directory as Parquet and read back."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_scratch_table(stage(spark, docs, sf_dir), name)
    return docs
