"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.text import WORD_PATTERN
from ledgerloom.operators.frames import literal_frame
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One",
    "a\x00b",
    "no break here",
    "é É 漢字 🙂",
    "x" * 70_000,
    "1 2 3",
]
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "digest",
        "_digest_0",
        "keep_id",
        "kept",
        "rank",
        "row",
        "address",
        "bucket",
        "cell",
        "label",
        "node",
        "count",
    ),
    *(
        "starts",
        "token",
        "draw",
        "score",
        "level",
        "original",
        "carried",
        "rate",
        "slot",
        "a.b",
        "n_bytes",
    ),
]


def make_corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame from `rows`, with extra columns to expose name collisions."""
    return (
        literal_frame(spark, rows, schema)
        .repartition(3)
        .withColumns({name: F.lit("x") for name in CONFLICTING_COLUMN_NAMES})
    )


def generate_words(seed: int, length: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` random positions replaced by unique words."""
    positions = set(random.Random(seed).sample(range(len(words)), num_edits))
    return [
        f"edit{seed}.{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").encode().lower().decode() if lower else text or ""
    )


def get_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def assert_matches_statement(actual: DataFrame, sql: str, data_dir: str) -> None:
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(sql)
    assert actual.columns == expected.columns
    assert_same_rows(actual, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
