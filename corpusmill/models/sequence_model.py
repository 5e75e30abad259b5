"""Distributed training of a small sequence-to-sequence model from saved batches.

Training uses iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010). In each epoch,
every shard of batches fetches the weights it needs through a join and trains a local copy.
Spark then averages the copies per token.
"""

import logging
import math
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.functions.columns import div
from corpusmill.functions.hashing import random_long, random_int_below
from corpusmill.functions.sequences import BOS_ID, PAD_ID
from corpusmill.models.sequence_network import (
    generate,
    compute_losses,
    weights_per_token,
    train_step,
)
from corpusmill.operators.batching import unbatch
from corpusmill.operators.tokenizer import Tokenizer
from corpusmill.session import get_parallelism
from corpusmill.settings import DEFAULT_SEED
from corpusmill.sources.stored_table import StoredTable

# Scoring broadcasts all weights (four bytes each) to every executor. The limit fits the largest
# vocabulary at the default width. Weights are collected and broadcast one block at a time.
MAX_WEIGHTS = 200 * 2**20
WEIGHTS_PER_BLOCK = 16 * 2**20

_INITIAL_RANGE = 0.17
_MIN_SHARDS = 4
# Shards are hash-partitioned, so extra partitions make it unlikely that two share a task.
_TASKS_PER_SHARD = 4
_SCORES_PER_CALL = 2**22

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. Sharding depends on these and the data, never on cluster size."""

    width: int = 32
    learning_rate: float = 0.3
    n_rivals: int = 512
    rivals_per_shard: int = 2**15
    batches_per_shard: int = 2048
    seed: int = DEFAULT_SEED


def train(
    batches: DataFrame,
    tokenizer: Tokenizer,
    model: StoredTable,
    epochs: int = 2,
    settings: TrainingSettings = TrainingSettings(),
    val: DataFrame | None = None,
) -> None:
    """Train ``model`` up to a total of ``epochs`` epochs, checkpointing after each.

    Training resumes from a saved model if its batches and settings match. Otherwise the model is
    overwritten. If ``val`` batches are given, their mean loss per epoch is recorded as
    ``val_loss`` in the model's metadata, starting with the untrained model at epoch 0.
    """
    n_tokens = tokenizer.vocabulary.count()
    checksum = F.bit_xor(F.xxhash64("batch_id", "input_ids", "target_ids"))
    n_batches, fingerprint = batches.select(F.count("*"), checksum).first()
    run_config = {"batches": fingerprint, "n_tokens": n_tokens, **asdict(settings)}
    if model.notes().get("run") != run_config:
        model.replace(
            _init_weights(batches, n_tokens, settings), {"run": run_config, "epoch": 0}
        )

    n_shards = max(_MIN_SHARDS, math.ceil(n_batches / settings.batches_per_shard))
    _record_val_loss(model, val)
    for epoch in range(model.notes()["epoch"] + 1, epochs + 1):
        _log.info("Training epoch %d on %d shards", epoch, n_shards)
        averaged = _train_epoch(
            batches, n_shards, model.read(), n_tokens, epoch, settings
        )
        joined = model.read().join(
            averaged.toDF("token_id", "trained"), "token_id", "left"
        )
        updated = joined.select(
            "token_id", F.coalesce("trained", "weights").alias("weights")
        )
        model.replace(updated, model.notes() | {"epoch": epoch})
        _record_val_loss(model, val)


def predict(batches: DataFrame, tokenizer: Tokenizer, model: StoredTable) -> DataFrame:
    """Return one row per input/target pair with ``predicted_ids``, ``predicted_text`` and ``loss``."""
    scored = _score_batches(
        batches, _broadcast_weights(model), tokenizer.settings.target_length
    )
    return tokenizer.decode(scored, "predicted_ids", "predicted_text")


def _record_val_loss(model: StoredTable, val: DataFrame | None) -> None:
    epoch = str(model.notes()["epoch"])
    val_losses = model.notes().get("val_loss", {})
    if val is not None and epoch not in val_losses:
        blocks = _broadcast_weights(model)
        (loss,) = _score_batches(val, blocks, length=1).select(F.avg("loss")).first()
        model.note({"val_loss": val_losses | {epoch: loss}})
        for block in blocks:
            block.destroy()


def _score_batches(
    batches: DataFrame, blocks: list[Broadcast], length: int
) -> DataFrame:
    @F.arrow_udf("predicted_ids array<int>, loss double")
    def score(inputs: pa.Array, targets: pa.Array) -> pa.Array:
        weights = np.concatenate([block.value for block in blocks])
        predictions = []
        losses = []
        chunk_size = math.ceil(_SCORES_PER_CALL / max(len(weights), 2**15))
        for start in range(0, len(inputs), chunk_size):
            x, y = (
                _to_matrix(ids.slice(start, chunk_size)) for ids in (inputs, targets)
            )
            predictions.extend(generate(weights, x, length))
            losses.extend(compute_losses(weights, x, y))
        return pa.StructArray.from_arrays(
            [predictions, losses], ["predicted_ids", "loss"]
        )

    pairs = unbatch(
        batches.repartition(get_parallelism(batches.sparkSession), "batch_id")
    )
    scored = pairs.withColumn("_scores", score("input_ids", "target_ids"))
    return scored.select(*pairs.columns, "_scores.*")


def _init_weights(
    batches: DataFrame, n_tokens: int, settings: TrainingSettings
) -> DataFrame:
    """Initialize embeddings to small random values and output biases to log token frequencies."""
    targets = F.explode(
        F.array_remove(F.array_remove(F.flatten("target_ids"), PAD_ID), BOS_ID)
    )
    vocab_ids = batches.sparkSession.range(n_tokens).select(F.col("id").cast("int"))
    tokens = batches.select(targets.alias("token_id")).union(vocab_ids)
    embeddings = F.transform(
        F.sequence(F.lit(1), F.lit(weights_per_token(settings.width) - 1)),
        lambda index: random_long(settings.seed, "weights", "token_id", index)
        * (_INITIAL_RANGE / 2**63),
    )
    weights = F.array_append(embeddings, F.log("count")).cast("array<float>")
    return (
        tokens.groupBy("token_id").count().select("token_id", weights.alias("weights"))
    )


def _train_epoch(
    batches: DataFrame,
    n_shards: int,
    start: DataFrame,
    n_tokens: int,
    epoch: int,
    settings: TrainingSettings,
) -> DataFrame:
    """Train one epoch and return each token's weights, averaged over the shards that updated them."""

    def train_shard(shard: pa.Table, params: pa.Table) -> pa.Table:
        params = params.sort_by("token_id")
        tokens = params["token_id"].to_numpy()
        negative_pool = np.flatnonzero(params["is_rival"].to_numpy())
        weights = _to_matrix(params["weights"].combine_chunks()).copy()
        grad_sq_sums = np.zeros_like(weights)
        for batch_id, *sequences in zip(*shard.sort_by("batch_id").columns[:3]):
            rng = np.random.default_rng([settings.seed, epoch, batch_id.as_py()])
            negatives = rng.choice(negative_pool, settings.n_rivals)
            x, y = (
                np.searchsorted(tokens, _to_matrix(ids.values)) for ids in sequences
            )
            train_step(
                weights, grad_sq_sums, x, y, negatives, settings.learning_rate, n_tokens
            )
        changed = np.flatnonzero(grad_sq_sums.any(axis=1))
        rows = pa.FixedSizeListArray.from_arrays(
            weights[changed].ravel(), weights.shape[1]
        )
        return pa.table(
            {"token_id": tokens[changed], "weights": rows.cast(pa.list_(pa.float32()))}
        )

    shard_id = F.pmod("batch_id", F.lit(n_shards)).alias("shard")
    shards = batches.select("batch_id", "input_ids", "target_ids", shard_id)
    shard_params = _select_shard_tokens(
        shards, n_shards, n_tokens, epoch, settings
    ).join(start, "token_id")
    trained_weights = (
        shards.repartition(_TASKS_PER_SHARD * n_shards, "shard")
        .groupBy("shard")
        .cogroup(
            shard_params.repartition(_TASKS_PER_SHARD * n_shards, "for_shard").groupBy(
                "for_shard"
            )
        )
        .applyInArrow(train_shard, "token_id int, weights array<float>")
    )
    mean = Summarizer.mean(array_to_vector(F.col("weights")))
    return trained_weights.groupBy("token_id").agg(
        vector_to_array(mean, "float32").alias("weights")
    )


def _select_shard_tokens(
    shards: DataFrame,
    n_shards: int,
    n_tokens: int,
    epoch: int,
    settings: TrainingSettings,
) -> DataFrame:
    """Return the tokens each shard needs: its batch tokens, padding and negative sampling pool."""
    ids = F.concat(
        F.array(F.lit(PAD_ID)), F.flatten("input_ids"), F.flatten("target_ids")
    )
    batch_tokens = shards.select(
        "shard", F.explode(F.array_distinct(ids)), F.lit(False)
    )
    pool_size = min(n_tokens, settings.rivals_per_shard)
    sampled_id = random_int_below(
        n_tokens, settings.seed, f"rivals of epoch {epoch}", "id"
    )
    negative_id = (
        sampled_id if pool_size < n_tokens else (F.col("id") % n_tokens).cast("int")
    )
    pool_indices = shards.sparkSession.range(n_shards * pool_size)
    negative_pools = pool_indices.select(
        div(F.col("id"), pool_size), negative_id, F.lit(True)
    )
    shard_tokens = negative_pools.union(batch_tokens).toDF(
        "for_shard", "token_id", "is_rival"
    )
    return shard_tokens.groupBy("for_shard", "token_id").agg(
        F.max("is_rival").alias("is_rival")
    )


def _broadcast_weights(model: StoredTable) -> list[Broadcast]:
    run_config = model.notes()["run"]
    n_tokens = run_config["n_tokens"]
    row_width = weights_per_token(run_config["width"])
    if n_tokens * row_width > MAX_WEIGHTS:
        raise ValueError("The model is too large to score with; lower its width.")
    block_size = WEIGHTS_PER_BLOCK // row_width

    def broadcast_block(first_id: int) -> Broadcast:
        table = (
            model.read()
            .filter(F.col("token_id").between(first_id, first_id + block_size - 1))
            .toArrow()
        )
        weights = table.sort_by("token_id")["weights"].combine_chunks()
        return model.spark.sparkContext.broadcast(_to_matrix(weights))

    return [broadcast_block(first_id) for first_id in range(0, n_tokens, block_size)]


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)
