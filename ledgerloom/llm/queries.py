"""Each operator as a job over a folder with `documents.parquet` and `embeddings.parquet`."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import encode_texts
from ledgerloom.llm.embedding_dedup import find_embedding_duplicates
from ledgerloom.llm.exact_dedup import find_exact_duplicates
from ledgerloom.llm.language_id import fit_language_id_model, identify_languages
from ledgerloom.llm.licenses import scan_licenses
from ledgerloom.llm.lm_scoring import fit_language_model, score_documents
from ledgerloom.llm.mixing import (
    TemperedWeights,
    keyword_topic,
    sample_to_targets,
    word_count,
)
from ledgerloom.llm.near_dedup import MinMaxHash, find_near_duplicates
from ledgerloom.llm.sharding import write_shards
from ledgerloom.llm.substring_dedup import remove_repeated_passages
from ledgerloom.operators.materialize import materialize
from ledgerloom.sources.files import make_scratch_path
from ledgerloom.sources.inputs import Inputs

# Default mixture: sample half of the tokens, flattening the source distribution most and the topic distribution least.
MIXTURE_TARGETS = {
    "source": TemperedWeights(0.5),
    "lang": TemperedWeights(0.7),
    "topic": TemperedWeights(0.9),
}
MIXTURE_FRACTION = 0.5
# Keywords used to assign coarse topics to unlabeled documents.
TOPIC_KEYWORDS = {
    "legal": ["Licens", "rights reserved"],
    "contact": ["@"],
    "technical": ["=", "://"],
    "tabular": ["|"],
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).as_stored("documents")


def default_topic() -> Column:
    return keyword_topic(TOPIC_KEYWORDS, default="general")


def get_default_tokenizer_path() -> str:
    """Return the path of the word-level BPE vocabulary, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder with word_bpe_49k.json, or pass a tokenizer's path"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _assign_fold(n_folds: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n_folds, F.lit(0))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        read_documents(spark, data_dir), MinMaxHash(shingle_words=4)
    )


def document_shards(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write documents to shards of at most 64 MiB of text and return their shard assignments."""
    sharded = write_shards(
        read_documents(spark, data_dir), shard_dir or make_scratch_path(spark, "shards")
    )
    return sharded.select(
        "doc_id", "shard_id", "local_depth", "overflow_page", "n_bytes"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", (_assign_fold(3) == 1).alias("held_out")
    )
    return identify_languages(
        docs.drop("lang"), fit_language_id_model(docs.filter("NOT held_out"))
    ).drop("text")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the documents selected for a sample balanced by source, language and topic."""
    columns = [
        "doc_id",
        "source",
        "lang",
        default_topic().alias("topic"),
        word_count().alias("n_tokens"),
    ]
    docs = materialize(read_documents(spark, data_dir).select(*columns))
    return sample_to_targets(
        docs, MIXTURE_TARGETS, MIXTURE_FRACTION, tokens=F.col("n_tokens")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    encoded = encode_texts(
        read_documents(spark, data_dir),
        tokenizer_path or get_default_tokenizer_path(),
        with_decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses and the most restrictive one."""
    return scan_licenses(read_documents(spark, data_dir))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.9."""
    return find_embedding_duplicates(Inputs(spark, data_dir).as_stored("embeddings"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, marking the one with the largest ID as kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document, and return word counts and a cleaned-text digest."""
    cleaned = remove_repeated_passages(read_documents(spark, data_dir), min_words=13)
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model, holding out one seventh of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _assign_fold(7) == 2
    model = fit_language_model(docs.filter(~held_out))
    extra_columns = {
        "held_out": held_out,
        "train_tokens": F.lit(model.train_tokens).cast("long"),
    }
    scores = score_documents(docs, model).withColumns(extra_columns)
    count_columns = ["n_tokens", "n_known", "train_tokens"]
    return scores.select(
        "doc_id", "held_out", *count_columns, "base_score", "score", "perplexity"
    )
