"""Mix a corpus to target weights by iterative proportional fitting (Deming and Stephan, 1940).

Targets are token shares along several dimensions at once, such as source, language and topic. Documents are
first aggregated into cells, one per combination of labels. Raking then scales each cell's sampling rate to match each
dimension's marginal in turn until the rates converge, and each document is sampled at the rate of its cell.
Effective rates are capped at 1 throughout, so other cells make up the shortfall of a fully sampled cell.

Only built-in Spark SQL functions are used, and texts are not shuffled as long as the cell table can be broadcast.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.text import WORD_PATTERN, get_unused_column_name
from ledgerloom.operators.materialize import (
    broadcast_if_small,
    materialize_with_metrics,
)

MAX_SWEEPS = 60
TOLERANCE = 1e-4
_SWEEPS_PER_CHECKPOINT = 6
_CELLS_PER_TASK = 1_000_000
_MAX_RATE = (
    1e100  # Prevents the rate from overflowing when a label can never meet its target.
)


@dataclass(frozen=True)
class TemperedWeights:
    """Weights each label by its token count raised to `exponent`: 1 keeps the corpus distribution, 0 is uniform."""

    exponent: float


Target = TemperedWeights | Mapping[str | None, float]


def word_count(text_col: str = "text") -> Column:
    """Count words, as a proxy for the token count before a corpus is tokenized."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def keyword_topic(
    keywords: Mapping[str, Sequence[str]], default: str, text_col: str = "text"
) -> Column:
    """Return the first topic with a keyword in the text, or `default`. Intended for corpora without topic labels."""
    matches = (
        F.when(F.col(text_col).contains(word), topic)
        for topic, words in keywords.items()
        for word in words
    )
    return F.coalesce(*matches, F.lit(default))


def sample_to_targets(
    docs_df: DataFrame,
    targets: Mapping[str, Target],
    fraction: float,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's calibrated sampling `probability` and a `kept` flag marking the sampled rows.

    `targets` maps each label column to per-value weights or to `TemperedWeights`. In expectation the sample
    holds `fraction` of all tokens, in those proportions. `tokens` is the document size and defaults to `word_count`.

    Null is treated as a regular label. Labels without a weight are excluded, and weights are normalized over the labels
    that have tokens. A label too small for its share is kept in full, never oversampled. If targets conflict,
    the last column takes precedence. A null or negative size counts as 0, and a cell without tokens has probability 0.
    Sampling hashes `doc_id` and `seed`, so rows with the same ID, including null, get the same random value.
    """
    if not targets or not 0 < fraction <= 1:
        raise ValueError(
            "give at least one target, and a fraction above 0 and at most 1"
        )
    cell_col = get_unused_column_name(docs_df, "cell")
    rate_col = get_unused_column_name(docs_df, "rate")
    cell_key = F.struct(
        *(
            F.col(name).cast("string").alias(f"label_{n}")
            for n, name in enumerate(targets)
        )
    )
    token_count = F.greatest(word_count() if tokens is None else tokens, F.lit(0)).cast(
        "double"
    )
    cells_df = (
        docs_df.groupBy(cell_key.alias("cell"))
        .agg(F.sum(token_count).alias("tokens"))
        .select("cell", "tokens")
    )
    rates_df = _rake_cells(cells_df, list(targets.values()), fraction).toDF(
        cell_col, rate_col
    )

    joined_df = docs_df.join(
        broadcast_if_small(rates_df), cell_key == F.col(cell_col), "left"
    )
    random_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    probability = F.coalesce(rate_col, F.lit(0.0))
    return joined_df.withColumns(
        {"probability": probability, "kept": random_value < probability}
    ).drop(cell_col, rate_col)


def _rake_cells(
    cells_df: DataFrame, targets: Sequence[Target], fraction: float
) -> DataFrame:
    """Fit a sampling probability for each cell that has tokens, using iterative proportional fitting."""
    cells_df, metrics = materialize_with_metrics(
        cells_df, cells=F.count("*"), tokens=F.sum("tokens")
    )
    token_budget = fraction * (metrics["tokens"] or 0.0)
    num_partitions = max(1, math.ceil(metrics["cells"] / _CELLS_PER_TASK))
    target_marginals = {
        f"goal_{n}": token_budget * F.col(f"share_{n}") for n in range(len(targets))
    }
    cells_df = (
        cells_df.filter("tokens > 0").select("*", "cell.*").coalesce(num_partitions)
    )
    state_df = _add_target_shares(cells_df, targets).withColumns(
        {**target_marginals, "rate": F.lit(float(fraction))}
    )

    probability = F.least("rate", F.lit(1.0))
    for _ in range(MAX_SWEEPS // _SWEEPS_PER_CHECKPOINT):
        state_df = state_df.coalesce(num_partitions)
        for _ in range(_SWEEPS_PER_CHECKPOINT):
            state_df = state_df.withColumn("previous", probability)
            for n in range(len(targets)):
                marginal = F.sum(F.col("tokens") * probability).over(
                    Window.partitionBy(f"label_{n}")
                )
                scaled_rate = F.coalesce(
                    F.try_divide(F.col("rate") * F.col(f"goal_{n}"), marginal),
                    F.lit(0.0),
                )
                state_df = state_df.withColumn(
                    "rate", F.least(scaled_rate, F.lit(_MAX_RATE))
                )
        state_df, metrics = materialize_with_metrics(
            state_df, change=F.max(F.abs(probability - F.col("previous")))
        )
        if (metrics["change"] or 0) < TOLERANCE:
            break
    return state_df.select("cell", probability)


def _add_target_shares(cells_df: DataFrame, targets: Sequence[Target]) -> DataFrame:
    """Add one column per dimension with the target share of the sample for the cell's label."""
    weight_exprs, total_exprs = {}, {}
    for n, target in enumerate(targets):
        label, label_window = F.col(f"label_{n}"), Window.partitionBy(f"label_{n}")
        if isinstance(target, TemperedWeights):
            weight_exprs[f"weight_{n}"] = F.pow(
                F.sum("tokens").over(label_window), float(target.exponent)
            )
        elif all(weight >= 0 for weight in target.values()):
            cases = (
                F.when(label.eqNullSafe(value), float(weight))
                for value, weight in target.items()
            )
            weight_exprs[f"weight_{n}"] = F.coalesce(*cases, F.lit(0.0))
        else:
            raise ValueError("weights cannot be negative")
        weight_exprs[f"cells_{n}"] = F.count("*").over(label_window)
        total_exprs[f"share_{n}"] = F.sum(F.col(f"weight_{n}") / F.col(f"cells_{n}"))
    weighted_df, metrics = materialize_with_metrics(
        cells_df.withColumns(weight_exprs), **total_exprs
    )
    return weighted_df.withColumns(
        {
            name: F.col(f"weight_{n}") / (metrics[name] or 1.0)
            for n, name in enumerate(total_exprs)
        }
    )
