"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a separate logistic classifier over hashed byte n-grams.
Codewords are far apart in Hamming distance, so a few bit errors do not change the prediction. Decoding is
loss-weighted (Escalera, Pujol and Radeva, 2010): the distance to a language is the sum of each classifier's loss
against that language's bit, weighted by the classifier's accuracy on holdout texts in that language.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.text import to_list_array, iter_chunks, get_unused_column_name
from ledgerloom.operators.frames import literal_frame
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000
MAX_LANGUAGES = 1000
MIN_MARGIN = 0.5

_FEATURE_BITS = 18
_EXAMPLES_PER_TRAINER = 500
_EPOCHS = 6
_LEARNING_RATE = 0.5
_HOLDOUT_INTERVAL = 8
# Map non-letter ASCII bytes to spaces and leave all other bytes unchanged.
_NOT_LETTERS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_LETTERS_ONLY = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))
# For each n-gram size from 1 to 4 bytes: a mask to extract it from a 32-bit window and an odd hash multiplier.
_MASKS = np.array([[0xFF], [0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_MULTIPLIERS = np.array(
    [[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D], [0x27D4EB2F]], np.uint32
)
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, runner_up string, ambiguous boolean"
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language identification model."""

    languages: list[str]
    codewords: np.ndarray  # Shape (languages, bits); each entry is +1 or -1.
    weights: np.ndarray  # Shape (features, bits).
    reliability: np.ndarray  # Shape (languages, bits); each row sums to 1.

    def margins(self, texts: pa.StringArray) -> np.ndarray:
        """Return each classifier's log odds of +1 for each text."""
        return np.array(
            [
                values @ self.weights.take(features, axis=0)
                for features, values in _extract_features(texts)
            ]
        )

    def shares(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of margins to language scores that sum to 1, based on weighted logistic loss."""
        distances = sum(
            np.logaddexp(0, -bit * margins)
            @ (self.reliability * (self.codewords == bit)).T
            for bit in (-1, 1)
        )
        odds = np.exp(
            self.codewords.shape[1] * (distances.min(axis=1, keepdims=True) - distances)
        )
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for up to five languages, or otherwise pick the best-separated random code."""
    if n_languages <= 5:
        splits = np.arange(1, max(2, 2 ** max(n_languages - 1, 0)))
        return (splits >> np.arange(n_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    n_bits = math.ceil(6 * math.log2(n_languages))
    balanced_code = np.tile(np.arange(n_languages)[:, None] % 2 * 2.0 - 1, n_bits)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T - 2 * n_bits * np.eye(n_languages)).max(),
    ).astype(np.int64)


def fit_language_id_model(
    labelled: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE
) -> LanguageIdModel:
    """Fit a model on `text` and `lang`, skipping rows where either is null or the text contains no letters.

    Up to `examples_per_language` distinct, untruncated texts per language are sampled by hash. They are sharded
    across tasks that each train all classifiers, and the weights are averaged. Raises `ValueError` for more than
    `MAX_LANGUAGES` languages, which caps the model size at 64 MB.
    """
    valid_df = labelled.select(F.col("lang").cast("string"), "text").filter(
        r"lang IS NOT NULL AND text RLIKE r'\p{L}'"
    )
    valid_df = valid_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    counts_df = valid_df.groupBy("lang").agg(F.approx_count_distinct("draw"))
    counts = dict(counts_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    codebook = codewords(len(counts))
    weights = np.zeros((2**_FEATURE_BITS, codebook.shape[1]), np.float32)
    model = LanguageIdModel(
        list(counts), codebook, weights, np.full(codebook.shape, 1 / codebook.shape[1])
    )
    if len(counts) < 2:
        return model

    examples, metrics = materialize_with_metrics(
        _sample_per_language(valid_df, counts, examples_per_language), n=F.count("*")
    )
    is_holdout = F.col("rank") % _HOLDOUT_INTERVAL == 0
    n_shards = math.ceil(metrics["n"] / _EXAMPLES_PER_TRAINER)
    model = replace(
        model, weights=_train_weights(examples.filter(~is_holdout), codebook, n_shards)
    )
    return replace(
        model, reliability=_estimate_reliability(examples.filter(is_holdout), model)
    )


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, its `score` from 0 to 1, the `runner_up` language and an `ambiguous` flag to `docs`.

    Only the `text` column is used. A prediction is ambiguous if the top two scores differ by less than `min_margin`;
    ties go to the language that sorts first. Text that is null or contains no letters is labelled `und` with score 0
    and is not ambiguous. The same applies to every text if the model has no languages.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageIdModel(**broadcast_model.value)
        chunks = iter_chunks([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays(
            [_predict_batch(local_model, chunk["text"], min_margin) for chunk in chunks]
        )

    prediction_col = get_unused_column_name(docs, "answer")
    has_letter = F.col("text").rlike(r"\p{L}")
    defaults = {
        "lang_pred": UNDETERMINED,
        "score": 0.0,
        "runner_up": None,
        "ambiguous": False,
    }
    fallback = F.struct(*map(F.lit, defaults.values())).cast(
        f"struct<{_PREDICTION_SCHEMA}>"
    )
    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on the prediction.
    prediction = F.when(has_letter, predict.asNondeterministic()("text")).otherwise(
        fallback
    )
    scored = docs.withColumn(
        prediction_col, prediction if model.languages else fallback
    )
    return scored.withColumns(
        {name: F.col(prediction_col)[name] for name in defaults}
    ).drop(prediction_col)


def _sample_per_language(
    df: DataFrame, counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample the `quota` distinct texts with the lowest `draw` per language, adding a numeric `label` and `rank`."""
    # Downsample to about twice the quota before the shuffle to limit the size of the lists being sorted.
    rates = [
        (lang, label, 2 * quota / counts[lang]) for label, lang in enumerate(counts)
    ]
    rates = F.broadcast(
        literal_frame(df.sparkSession, rates, "lang string, label int, rate double")
    )
    sampled = materialize(
        df.join(rates, "lang")
        .filter("draw <= rate")
        .select("label", "draw", "text")
        .distinct()
    )
    bottom_k = sampled.groupBy("label").agg(
        F.slice(F.sort_array(F.collect_set("draw")), 1, quota).alias("draws")
    )
    ranks = bottom_k.selectExpr("label", "posexplode(draws)").selectExpr(
        "label", "col AS draw", "pos + 1 AS rank"
    )
    return sampled.join(broadcast_if_small(ranks), ["label", "draw"])


def _predict_batch(
    model: LanguageIdModel, texts: pa.StringArray, min_margin: float
) -> pa.StructArray:
    # Pad with a column of zeros for "no language", so the runner-up is null when the model has only one language.
    scores = np.pad(model.shares(model.margins(texts)), [(0, 0), (0, 1)])
    languages = pa.array([*model.languages, None], pa.string())
    best, second = np.argsort(-scores, axis=1, kind="stable").T[:2]
    best_score, second_score = (
        scores[np.arange(len(texts)), indices] for indices in (best, second)
    )
    columns = [
        languages.take(best),
        best_score,
        languages.take(second),
        best_score - second_score < min_margin,
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "runner_up", "ambiguous"]
    )


def _extract_features(texts: pa.StringArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a sparse unit vector per text: hashed n-gram indices and the square roots of their frequencies."""
    for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist():
        padded = b" " + text.translate(_LETTERS_ONLY) + b"   "
        windows = np.ndarray(len(padded) - 3, "<u4", padded, strides=(1,)).copy()
        hashed = ((windows & _MASKS) * _MULTIPLIERS) >> (32 - _FEATURE_BITS)
        features, counts = np.unique(hashed, return_counts=True)
        yield features, np.sqrt(counts / hashed.size, dtype=np.float32)


def _train_weights(
    examples: DataFrame, codebook: np.ndarray, n_shards: int
) -> np.ndarray:
    shape = (2**_FEATURE_BITS, codebook.shape[1])

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("draw", "ascending"), ("label", "ascending")])
        vectors = list(_extract_features(shard["text"].combine_chunks()))
        targets = codebook[shard["label"].to_numpy()].astype(np.float32)
        weights = np.zeros(shape, np.float32)
        grad_sq_sum = np.full(shape[0], 1e-3, np.float32)
        for _ in range(_EPOCHS):
            for (features, values), bits in zip(vectors, targets):
                active_weights = weights.take(features, axis=0)
                errors = (bits - np.tanh(values @ active_weights / 2)) / 2
                grad_sq_sum[features] += values**2 * np.mean(errors**2)
                weights[features] = active_weights + np.outer(
                    _LEARNING_RATE * values / np.sqrt(grad_sq_sum[features]), errors
                )
        nonzero = np.flatnonzero(weights.any(axis=1))
        return pa.table(
            {
                "feature": nonzero,
                "bits": to_list_array(
                    weights[nonzero].ravel(), np.arange(len(nonzero) + 1) * shape[1]
                ),
            }
        )

    sharded = examples.withColumn(
        "trainer", F.pmod(F.xxhash64("draw"), F.lit(n_shards))
    )
    shard_weights = sharded.groupBy("trainer").applyInArrow(
        train_shard, "feature long, bits array<float>"
    )
    sums = (
        shard_weights.groupBy("feature")
        .agg(*(F.sum(F.col("bits")[bit]) for bit in range(shape[1])))
        .toArrow()
    )
    weights = np.zeros(shape, np.float32)
    weights[sums["feature"].to_numpy()] = (
        np.column_stack([column.to_numpy() for column in sums.columns[1:]]) / n_shards
    )
    return weights


def _estimate_reliability(examples: DataFrame, model: LanguageIdModel) -> np.ndarray:
    """Return each classifier's smoothed accuracy per language, normalized to sum to 1 for each language."""

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            is_correct = (
                model.margins(chunk["text"])
                * model.codewords[chunk["label"].to_numpy()]
                > 0
            )
            yield pa.record_batch(
                {"label": chunk["label"], "marks": is_correct.tolist()}
            )

    results = examples.mapInArrow(
        evaluate_partition, "label int, marks array<boolean>"
    ).selectExpr("label", "posexplode(marks)")
    accuracy_df = results.groupBy("label", "pos").agg(
        (F.count_if("col") + 1) / (F.count("*") + 2)
    )
    accuracy = np.full(model.codewords.shape, 0.5)
    for label, bit, bit_accuracy in accuracy_df.collect():
        accuracy[label, bit] = bit_accuracy
    return accuracy / accuracy.sum(axis=1, keepdims=True)
