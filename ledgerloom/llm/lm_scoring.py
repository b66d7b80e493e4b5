"""Train a hashed maximum-entropy language model on a corpus and use it to score documents.

Training makes one pass over the documents, split into a few phases (iterative parameter mixing: McDonald, Hall and
Mann, 2010). In each phase, tasks start from the same weights and run gradient descent on their own shards. Their
updates are averaged and added to the stored weights in Spark. For both training and scoring, a task buffers a bounded
amount of encoded text and loads one weight table at a time. The vocabulary grows with the corpus, so token counts stay
in a table: ranks are broadcast for common tokens and joined for rare tokens. The model treats both identically.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.lm_weights import (
    BLOCK_SCHEMA,
    WeightBlock,
    StoredWeights,
    iter_blocks,
    create_zero_blocks,
)
from ledgerloom.llm.maxent import (
    MAX_CONTEXT_OFFSET,
    NUM_TABLES,
    BRANCHING_FACTOR,
    EncodedTexts,
    Lexicon,
    Tree,
    aligned_empty,
    compute_context_gains,
    train_adagrad,
    compute_history_hashes,
    weights_to_odds,
    tokenize_texts,
)
from ledgerloom.llm.parcels import apply_by_group, pack_records, get_envelope_schema
from ledgerloom.llm.text import (
    to_list_array,
    sizes_to_offsets,
    iter_chunks,
    string_hashes,
    select_texts,
)
from ledgerloom.operators.materialize import write_scratch_table
from ledgerloom.sources.files import make_scratch_path

MAX_COMMON_TOKENS = 2**20
MIN_TABLE_ROWS = 2**17
TOKENS_PER_TRAINER = 2_500_000

_TABLE_GROWTH = 32  # Extra weight rows, as a multiple of the square root of the training token count.
_FAN_IN = 64
_ENTRY_BYTES = (
    96  # Per-entry overhead in a join's hash table, excluding the token itself.
)
_HASHED_BYTES = (
    128 * 2**20
)  # Maximum size of the token count hash table built by one task.
_COUNT_BATCH_SIZE = 1_000_000
_GROUP_TEXT_BYTES = (
    32 * 2**20
)  # Bytes of input text per hash bucket when counting tokens.
_SCORED_BYTES = (
    32 * 2**20
)  # Bytes a scoring task buffers before each pass over the weight tables.
_COUNTS_SCHEMA = pa.schema({"token": pa.string(), "count": pa.int64()})
_CONTEXT_COLUMNS = [f"back_{offset}" for offset in range(1, MAX_CONTEXT_OFFSET + 1)]
_POSITION_BITS = 33  # Low bits of monotonically_increasing_id() that hold the row index within a partition.
_UPDATES_SCHEMA = f"{BLOCK_SCHEMA}, trainer int"


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. `counts` contains every distinct training `token` with its `count` and `rank`."""

    counts: DataFrame
    counts_bytes: int  # Estimated size of `counts` as a hash table.
    train_tokens: int
    smoothed_total: int  # Add-one smoothing denominator: training tokens + distinct tokens + 1 for the unknown token.
    lexicon: Lexicon  # Common tokens only.
    tree: Tree
    stored: StoredWeights

    @property
    def weights(self) -> np.ndarray:
        """Load all weight tables into one local array for inspection. Not needed for scoring."""
        tables = np.empty(
            (NUM_TABLES, self.stored.table_rows, BRANCHING_FACTOR), np.float32
        )
        for table_id, table in enumerate(tables):
            for block in self.stored.blocks(table_id):
                table[block.rows] = block.weights
        return tables.reshape(-1, BRANCHING_FACTOR)


def fit_language_model(
    docs: DataFrame,
    phases: int = 4,
    table_rows: int | None = None,
    trainer_tokens: int = TOKENS_PER_TRAINER,
    max_common_tokens: int = MAX_COMMON_TOKENS,
) -> LanguageModel:
    """Train a model on every token in `docs`. The result is independent of row order and partitioning.

    Each task trains on about `trainer_tokens` tokens, and at most `max_common_tokens` tokens are broadcast. The weights
    are two tables of `table_rows` rows. The default size scales with the square root of the token count, since a task
    holds a whole table in memory. A model fitted on empty input contains only the unknown token, with probability 1.
    """
    texts = select_texts(docs)
    spark = docs.sparkSession
    counts = _rank_tokens(write_scratch_table(_count_tokens(texts), "tokens"))
    size_expr = f"nvl(sum(octet_length(token) + {_ENTRY_BYTES}), 0)"
    total_tokens, vocab_size, counts_bytes = counts.selectExpr(
        "nvl(sum(count), 0)", "count(*)", size_expr
    ).first()
    common_df = counts.filter(
        f"rank < {max_common_tokens} AND count > 1 AND octet_length(token) <= 64"
    )
    lexicon = Lexicon.of(common_df.select("token", "rank").toArrow())
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("size"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    tree = Tree.of(histogram["count"].to_numpy(), histogram["size"].to_numpy())

    table_rows = table_rows or MIN_TABLE_ROWS + _TABLE_GROWTH * math.isqrt(total_tokens)
    state = spark.sparkContext.broadcast((tuple(lexicon), tuple(tree)))
    trainers = max(1, math.ceil(total_tokens / (phases * trainer_tokens)))
    sharded_df = texts.select("text", F.xxhash64("doc_id", "text").alias("draw"))
    sharded_df = sharded_df.selectExpr(
        "*",
        f"int(pmod(draw, {phases})) AS phase",
        f"pmod(hash(draw), {trainers}) AS trainer",
    )
    rare_ranks_df = (
        _find_rare_tokens(sharded_df, state)
        .join(_apply_join_hint(counts, counts_bytes), "token")
        .drop("count")
        .distinct()
    )
    train_df = sharded_df.unionByName(
        write_scratch_table(rare_ranks_df, "entries"), allowMissingColumns=True
    )
    stored = StoredWeights.write(
        create_zero_blocks(spark, table_rows),
        make_scratch_path(spark, "weights"),
        table_rows,
        "zstd",
    )
    for phase in range(phases):
        phase_df = train_df.filter(F.col("phase") == phase).drop("phase")
        blocks_rdd = _updated(
            stored,
            _compute_trainer_updates(phase_df, state, stored, trainers),
            trainers,
        ).rdd
        stored = StoredWeights.write(
            spark.createDataFrame(blocks_rdd, BLOCK_SCHEMA),
            make_scratch_path(spark, "weights"),
            table_rows,
        )
        # Every trainer shuffles a whole table, so delete the shuffle files to free disk space for later phases.
        blocks_rdd.cleanShuffleDependencies(blocking=True)
    state.destroy()
    return LanguageModel(
        counts,
        counts_bytes,
        total_tokens,
        total_tokens + vocab_size + 1,
        lexicon,
        tree,
        stored,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return one row per document with `doc_id`, `n_tokens`, `n_known`, `base_score`, `score` and `perplexity`.

    Texts are tokenised into words, with A-Z lowercased, plus an end token. Null and empty texts have only that token.
    `n_known` counts tokens seen in training. `score` is the log10 probability of the whole text under the model, and
    `base_score` is the same under the add-one unigram model. Rows are scored independently, regardless of `doc_id`.
    """
    state = docs.sparkSession.sparkContext.broadcast(
        (tuple(model.lexicon), tuple(model.tree))
    )
    stored = model.stored

    def score_common_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*state.value[0])
        tree = Tree(*state.value[1])
        for buffer in _buffer_by_size(
            (
                _compute_unigram_scores(chunk, lexicon, tree)
                for chunk in iter_chunks(batches)
            ),
            _SCORED_BYTES,
        ):
            yield from _add_common_gains(buffer, tree, stored)

    def score_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree = Tree(*state.value[1])
        for buffer in _buffer_by_size(((batch,) for batch in batches), _SCORED_BYTES):
            rows = pa.Table.from_batches(batch for (batch,) in buffer)
            history_hashes = np.array(
                [rows[name].to_numpy() for name in _CONTEXT_COLUMNS]
            ).view(np.uint64)
            ranks, codes = np.unique(
                rows["rank"].fill_null(tree.unknown).to_numpy(), return_inverse=True
            )
            gains = sum(
                compute_context_gains(
                    tree, odds, history_hashes, ranks, codes, [table_id]
                )
                for table_id, odds in _iter_table_odds(stored)
            )
            yield from rows.select(["row", "count"]).append_column(
                "gain", pa.array(gains)
            ).to_batches()

    base_schema = "doc_id long, n_tokens long, common_logs double, n_common long"
    rare_schema = ", ".join(
        ["token string", *(f"{name} long" for name in _CONTEXT_COLUMNS)]
    )
    scored_df = select_texts(docs).mapInArrow(
        score_common_tokens,
        f"{base_schema}, rare array<struct<{rare_schema}>>, common_gain double",
    )
    scored_df = write_scratch_table(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_scores_df = (
        scored_df.selectExpr("row", "inline(rare)")
        .join(_apply_join_hint(model.counts, model.counts_bytes), "token", "left")
        .drop("token")
        .mapInArrow(score_rare_tokens, "row long, count long, gain double")
        .groupBy("row")
        .agg(
            F.count("count").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"),
            F.sum("gain").alias("rare_gain"),
        )
    )
    base_score = F.expr("common_logs + nvl(rare_logs, 0)") - F.col(
        "n_tokens"
    ) * math.log10(model.smoothed_total)
    score = base_score + F.expr("common_gain + nvl(rare_gain, 0)") / math.log(10)
    return scored_df.join(rare_scores_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.expr("n_common + nvl(rare_known, 0) AS n_known"),
        base_score.alias("base_score"),
        score.alias("score"),
        F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
    )


def _compute_unigram_scores(
    chunk: pa.RecordBatch, lexicon: Lexicon, tree: Tree
) -> tuple[pa.RecordBatch, EncodedTexts]:
    """Return a batch of per-text unigram statistics and rare tokens, along with the encoded texts."""
    tokens = tokenize_texts(chunk["text"])
    encoded = lexicon.coded(tokens)
    is_common = encoded.ranks >= 0
    log_counts = np.zeros(len(encoded.ranks))
    log_counts[is_common] = np.log10(
        tree.masses(encoded.ranks[is_common, None] + [0, 1])[:, 0]
    )
    rare_indices = np.flatnonzero(~is_common.take(encoded.codes))
    rare_fields = [
        tokens.vocabulary.take(tokens.codes[rare_indices]),
        *compute_history_hashes(encoded).take(rare_indices, axis=1).view(np.int64),
    ]
    rare_offsets = np.searchsorted(rare_indices, tokens.bounds)
    scores = {
        "doc_id": chunk["doc_id"].take(
            np.arange(len(chunk))
        ),  # Copy: a slice would keep the batch's texts in memory.
        "n_tokens": tokens.sizes,
        "common_logs": np.add.reduceat(
            log_counts.take(encoded.codes), tokens.bounds[:-1]
        ),
        "n_common": tokens.sizes - np.diff(rare_offsets),
        "rare": to_list_array(
            pa.StructArray.from_arrays(rare_fields, ["token", *_CONTEXT_COLUMNS]),
            rare_offsets,
        ),
    }
    return pa.record_batch(scores), encoded


def _add_common_gains(
    buffer: list[tuple[pa.RecordBatch, EncodedTexts]], tree: Tree, stored: StoredWeights
) -> list[pa.RecordBatch]:
    """Append a `common_gain` column, summed over all weight tables, to each batch of scores."""
    gains = [
        [_compute_common_gains(texts, tree, table_id, odds) for _, texts in buffer]
        for table_id, odds in _iter_table_odds(stored)
    ]
    return [
        scores.append_column("common_gain", pa.array(sum(table_gains)))
        for (scores, _), *table_gains in zip(buffer, *gains)
    ]


def _compute_common_gains(
    texts: EncodedTexts, tree: Tree, table_id: int, odds: np.ndarray
) -> np.ndarray:
    """Sum the context gains of each text's common tokens for one weight table."""
    gains = compute_context_gains(
        tree, odds, compute_history_hashes(texts), texts.ranks, texts.codes, [table_id]
    )
    return np.add.reduceat(gains, texts.bounds[:-1])


def _buffer_by_size(items: Iterable[tuple], target_bytes: int) -> Iterator[list[tuple]]:
    """Yield lists of items totalling about `target_bytes`. The same list is cleared and reused on each iteration."""
    buffer, buffered_bytes = [], 0
    for item in items:
        buffer.append(item)
        buffered_bytes += sum(part.nbytes for part in item)
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer.clear()
            buffered_bytes = 0
    if buffer:
        yield buffer


def _iter_table_odds(stored: StoredWeights) -> Iterator[tuple[int, np.ndarray]]:
    """Yield `(table_id, odds)` for each weight table. The `odds` array is overwritten on each iteration."""
    odds = aligned_empty(stored.table_rows, BRANCHING_FACTOR)
    for table_id in range(NUM_TABLES):
        for block in stored.blocks(table_id):
            odds[block.rows] = weights_to_odds(block.weights)
        yield table_id, odds


def _apply_join_hint(counts: DataFrame, counts_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if `counts` is small enough per partition, else a sort-merge join, which can spill."""
    num_partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return counts.hint(
        "shuffle_hash" if counts_bytes <= num_partitions * _HASHED_BYTES else "merge"
    )


def _rank_tokens(counts: DataFrame) -> DataFrame:
    """Add a zero-based `rank` column, ordered by descending count.

    Ties are broken by hash so that no writing system is consistently ranked closest to the unknown token.
    """
    sorted_df = counts.sort(F.desc("count"), F.xxhash64("token"), "token")
    indexed_df = write_scratch_table(
        sorted_df.withColumn("id", F.monotonically_increasing_id()), "ranks"
    )
    partition_id = F.shiftright("id", _POSITION_BITS).cast("int")
    row_index = F.col("id") % 2**_POSITION_BITS
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = sizes_to_offsets(
        [partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))]
    )
    return indexed_df.select(
        "token",
        "count",
        (F.get(F.lit(offsets.tolist()), partition_id) + row_index).alias("rank"),
    )


def _find_rare_tokens(texts: DataFrame, state: Broadcast) -> DataFrame:
    """Return each occurrence of a `token` missing from the common lexicon, with its text's `phase` and `trainer`."""

    def extract_rare_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = tokenize_texts(chunk["text"])
            rare_indices = np.flatnonzero(Lexicon(*state.value[0]).ranks(tokens) < 0)
            shard_keys = chunk.select(["phase", "trainer"]).take(
                tokens.owners[rare_indices]
            )
            yield shard_keys.append_column(
                "token", tokens.vocabulary.take(tokens.codes[rare_indices])
            )

    return texts.mapInArrow(extract_rare_tokens, "phase int, trainer int, token string")


def _count_tokens(texts: DataFrame) -> DataFrame:
    """Return each distinct `token` with its `count`. Map-side aggregation prevents skew from frequent tokens."""
    num_buckets = math.ceil(
        (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / _GROUP_TEXT_BYTES
    )

    def aggregate_and_bucket(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        counts = _sum_token_counts(pa.concat_batches(buffer))
        return pack_records(counts, string_hashes(counts["token"]) % num_buckets)

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for chunk in iter_chunks(batches):
            if (
                sum(map(len, buffer)) > _COUNT_BATCH_SIZE
                or sum(batch.nbytes for batch in buffer) > _GROUP_TEXT_BYTES
            ):
                yield aggregate_and_bucket(buffer)
                buffer = []
            tokens = tokenize_texts(chunk["text"])
            buffer.append(
                pa.record_batch(
                    [tokens.vocabulary, np.bincount(tokens.codes)], _COUNTS_SCHEMA
                )
            )
        if buffer:
            yield aggregate_and_bucket(buffer)

    packed_df = texts.select("text").mapInArrow(
        compute_partial_counts, get_envelope_schema(_COUNTS_SCHEMA)
    )
    return apply_by_group(
        packed_df, _COUNTS_SCHEMA, _sum_token_counts, "token string, count long"
    )


def _sum_token_counts(counts: pa.RecordBatch) -> pa.RecordBatch:
    encoded = counts["token"].dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts["count"].to_numpy())
    return pa.record_batch(
        [encoded.dictionary, totals.astype(np.int64)], _COUNTS_SCHEMA
    )


def _compute_trainer_updates(
    train_df: DataFrame, state: Broadcast, stored: StoredWeights, trainers: int
) -> DataFrame:
    """Compute each trainer's per-block deltas to the weights and squared gradients.

    Each row of `train_df` holds either a text or the rank of a rare token in that trainer's texts. Rank rows have a
    null `draw`, so they sort first.
    """

    def encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> tuple[int | None, list[EncodedTexts]]:
        common_lexicon = Lexicon(*state.value[0])
        rare_lexicon = None
        rank_batches = []
        trainer_id = None
        chunks = []
        for batch in batches:
            trainer_id = batch["trainer"][0].as_py()
            num_rank_rows = batch["draw"].null_count
            rank_batches.append(
                batch.select(["token", "rank"]).take(np.arange(num_rank_rows))
            )
            for chunk in iter_chunks([batch.slice(num_rank_rows)]):
                rare_lexicon = rare_lexicon or Lexicon.of(
                    pa.Table.from_batches(rank_batches)
                )
                chunks.append(
                    common_lexicon.coded(tokenize_texts(chunk["text"]), rare_lexicon)
                )
        return trainer_id, chunks

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer_id, chunks = encode_partition(batches)
        if chunks:
            yield from (
                _to_update_record(trainer_id, delta)
                for delta in _train_block_deltas(Tree(*state.value[1]), stored, chunks)
            )

    return (
        train_df.repartitionById(trainers, "trainer")
        .sortWithinPartitions("draw")
        .mapInArrow(train_partition, _UPDATES_SCHEMA)
    )


def _train_block_deltas(
    tree: Tree, stored: StoredWeights, chunks: list[EncodedTexts]
) -> Iterator[WeightBlock]:
    """Train each weight table in turn on `chunks` and yield the delta for each block.

    Initial weights and weight deltas are rounded to float16. Training and accumulation use float32.
    """
    weights = aligned_empty(stored.table_rows, BRANCHING_FACTOR)
    squared_grads = np.empty(stored.table_rows, np.float32)
    for table_id in range(NUM_TABLES):
        for block in stored.blocks(table_id):
            weights[block.rows], squared_grads[block.rows] = (
                block.weights.astype(np.float16),
                block.squares,
            )
        for chunk in chunks:
            train_adagrad(
                tree,
                weights,
                squared_grads,
                compute_history_hashes(chunk),
                chunk.ranks,
                chunk.codes,
                [table_id],
            )
        for block in stored.blocks(table_id):
            deltas = weights[block.rows] - block.weights.astype(np.float16)
            yield WeightBlock(
                table_id,
                block.start,
                deltas.astype(np.float16),
                squared_grads[block.rows] - block.squares,
            )


def _updated(stored: StoredWeights, updates: DataFrame, trainers: int) -> DataFrame:
    """Return the stored blocks with the trainers' mean update applied, using tree aggregation for many trainers.

    Only block locations are shuffled with the updates. Each task reads the current weights directly from storage.
    """

    def merge_updates(key: tuple, records: pa.Table) -> pa.Table:
        return pa.table(
            _to_update_record(key[0].as_py(), _average_block_updates(records))
        )

    def apply_updates(records: pa.Table) -> pa.Table:
        (location,) = records.select(["table", "start", "file"]).drop_null().to_pylist()
        block = stored.block(**location)
        if len(records) > 1:
            deltas = records.drop_columns("file").drop_null()
            delta = (
                _average_block_updates(deltas)
                if trainers > 1
                else next(iter_blocks(deltas, np.float16))
            )
            block = WeightBlock(
                *block[:2],
                block.weights + delta.weights,
                block.squares + delta.squares / trainers,
            )
        return pa.table(block.record())

    num_groups = trainers
    while num_groups > _FAN_IN:
        num_groups = math.ceil(num_groups / _FAN_IN)
        updates = updates.withColumn("group", F.col("trainer") % num_groups)
        updates = updates.groupBy("group", "table", "start").applyInArrow(
            merge_updates, _UPDATES_SCHEMA
        )
    combined_df = updates.unionByName(
        stored.addresses(updates.sparkSession), allowMissingColumns=True
    )
    return combined_df.groupBy("table", "start").applyInArrow(
        apply_updates, BLOCK_SCHEMA
    )


def _average_block_updates(updates: pa.Table) -> WeightBlock:
    """Average one block's weight deltas, weighting each trainer by its share of each row's summed squared gradients."""
    deltas = list(iter_blocks(updates.sort_by("trainer"), np.float16))
    squared_grads = np.array([delta.squares for delta in deltas])
    shares = squared_grads / np.maximum(
        squared_grads.sum(axis=0), np.finfo(np.float32).tiny
    )
    weighted_mean = sum(
        delta.weights * share[:, None] for delta, share in zip(deltas, shares)
    )
    return deltas[0]._replace(
        weights=weighted_mean.astype(np.float16), squares=squared_grads.sum(axis=0)
    )


def _to_update_record(trainer_id: int, step: WeightBlock) -> pa.RecordBatch:
    return step.record().append_column("trainer", pa.array([trainer_id], pa.int32()))
