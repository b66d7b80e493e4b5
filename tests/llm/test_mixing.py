import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.mixing import TemperedWeights, keyword_topic, sample_to_targets
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus, get_executed_plan

SCHEMA = "doc_id long, source string, lang string, topic string, n long"
TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 3, "fr": 2},
    "topic": TemperedWeights(0),
}


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = rng.choices(["web", "books", None, "spam"], [6, 2, 2, 1], k=6000)
    langs = [
        "en" if rng.random() < (0.8 if source == "web" else 0.5) else "fr"
        for source in sources
    ]
    return [
        (n, *labels, rng.choice("aab"), rng.randrange(99))
        for n, labels in enumerate(zip(sources, langs))
    ]


def shares(pdf, label_col: str, weight_col: str) -> dict:
    totals = (pdf["n"] * pdf[weight_col]).groupby(pdf[label_col].fillna("null")).sum()
    return (totals / totals.sum()).to_dict()


def test_sample_matches_all_target_marginals(spark):
    sampled_df = sample_to_targets(
        make_corpus(spark, make_skewed_rows(), SCHEMA), TARGETS, 0.5, tokens=F.col("n")
    )
    assert not any(
        keyword in get_executed_plan(sampled_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    pdf = sampled_df.toPandas()
    assert pdf.probability.max() == 1
    for weight_col, tolerance in (("probability", 1e-3), ("kept", 0.03)):
        assert (pdf.n * pdf[weight_col]).sum() / pdf.n.sum() == pytest.approx(
            0.5, abs=tolerance
        )
        source_shares = {"web": 0.5, "books": 0.25, "null": 0.25, "spam": 0}
        assert shares(pdf, "source", weight_col) == pytest.approx(
            source_shares, abs=tolerance
        )
        assert shares(pdf, "lang", weight_col) == pytest.approx(
            {"en": 0.6, "fr": 0.4}, abs=tolerance
        )
        assert shares(pdf, "topic", weight_col) == pytest.approx(
            {"a": 0.5, "b": 0.5}, abs=tolerance
        )


def test_label_too_small_for_target_share_is_not_downsampled(spark):
    rows = [(n, "rare" if n < 10 else "web", "en", "a", 1) for n in range(1000)]
    sampled_df = sample_to_targets(
        make_corpus(spark, rows, SCHEMA),
        {"source": TemperedWeights(0)},
        0.5,
        tokens=F.col("n"),
    )
    probabilities = dict(
        sampled_df.select("source", "probability").distinct().collect()
    )
    assert probabilities == pytest.approx({"rare": 1, "web": 250 / 990})


def test_sampling_is_deterministic_for_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *enumerate(EDGE_CASE_TEXTS), (None, "one two")]
    docs = make_corpus(spark, rows).withColumn(
        "topic", keyword_topic({"numbers": ["1"], "blank": ["\t"]}, "other")
    )
    sampled = (
        sample_to_targets(docs, {"topic": TemperedWeights(1)}, 0.5)
        .select("doc_id", "topic", "probability", "kept")
        .collect()
    )
    assert len(sampled) == len(rows) and len(set(sampled)) == len(set(rows))
    assert {row.topic: row.probability for row in sampled} == pytest.approx(
        {"numbers": 0.5, "other": 0.5, "blank": 0}
    )


def test_empty_input_returns_empty_sample(spark):
    assert sample_to_targets(
        make_corpus(spark, [], SCHEMA), TARGETS, 0.5, tokens=F.col("n")
    ).isEmpty()


def test_job_applies_temperature_sampling_to_source_language_and_topic(
    spark, sample_dir
):
    pdf = (
        queries.source_mixture(spark, sample_dir("sf0.01"))
        .withColumnRenamed("n_tokens", "n")
        .toPandas()
    )
    for label_col, target in queries.MIXTURE_TARGETS.items():
        weights = pdf.groupby(label_col).n.sum() ** target.exponent
        assert shares(pdf, label_col, "probability") == pytest.approx(
            (weights / weights.sum()).to_dict(), abs=1e-3
        )
