"""Training for the recurrent network that ``moodwire.models.network`` uses for inference.

Training is data-parallel. In every epoch, each block runs Adam on its local examples starting from
the global weights, and Spark averages the results (federated averaging, McMahan et al., 2017).
"""

import logging
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, sequence, transform

from moodwire.functions.labels import LABELS, class_index
from moodwire.models.evaluation import classification_report
from moodwire.models.examples import held_out, training_examples
from moodwire.models.network import LAYERS, RecurrentModel, softmax
from moodwire.models.vocabulary import INPUT_LENGTH, PADDING_ID, Tokenizer
from moodwire.operators.blocks import Blocks, vector_sum
from moodwire.operators.ragged import Ragged
from moodwire.sources.tables import read_table
from moodwire.stores.batches import load_table, save_table
from moodwire.workspace import checkpoint_dataframe, resolve_job_dir

log = logging.getLogger(__name__)

WIDTH = 8
_LAYER_SIZE = WIDTH * WIDTH + WIDTH * len(LABELS) + len(LABELS)
_LAYER_ROWS = math.ceil(_LAYER_SIZE / WIDTH)
_FEWEST_PER_BLOCK, _MOST_PER_BLOCK = 4000, 50_000
_UPDATES_PER_EPOCH = 200

# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999


def unpack_weights(weights: np.ndarray) -> list[np.ndarray]:
    """Split a flat vector into views of the recurrent matrix, dense matrix, bias and embeddings."""
    sizes = [WIDTH * WIDTH, WIDTH * len(LABELS), len(LABELS)]
    shapes = [(WIDTH, WIDTH), (WIDTH, len(LABELS)), (len(LABELS),), (-1, WIDTH)]
    return [
        part.reshape(shape)
        for part, shape in zip(np.split(weights, np.cumsum(sizes)), shapes)
    ]


def initial_weights(num_tokens: int, seed: int) -> np.ndarray:
    """Initialize weights with an identity recurrent matrix, so state carries across the text."""
    dense = np.random.default_rng(seed).normal(size=WIDTH * len(LABELS))
    return np.concatenate(
        [np.eye(WIDTH).ravel(), dense, np.zeros(len(LABELS) + num_tokens * WIDTH)]
    )


def loss_and_gradient(
    weights: np.ndarray, token_ids: np.ndarray, targets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean log loss of padded inputs and its gradient, by backpropagation through time.

    The padding embedding stays zero, so time steps that are padding in every row can be skipped.
    """
    recurrent, dense, bias, embeddings = unpack_weights(weights)
    steps = token_ids.T[(token_ids != PADDING_ID).any(axis=0)]
    states = np.zeros((len(steps) + 1, len(targets), WIDTH))
    for step, ids in enumerate(steps):
        states[step + 1] = np.tanh(embeddings[ids] + states[step] @ recurrent)
    probs = softmax(states[-1] @ dense + bias)
    grad_logits = (probs - np.eye(len(LABELS))[targets]) / len(targets)

    grad_input = 1 - states[1:] ** 2
    grad_state = grad_logits @ dense.T
    for step in reversed(range(len(steps))):
        grad_input[step] *= grad_state
        grad_state = grad_input[step] @ recurrent.T

    gradient = np.zeros_like(weights)
    grad_recurrent, grad_dense, grad_bias, grad_embeddings = unpack_weights(gradient)
    grad_recurrent += states[:-1].reshape(-1, WIDTH).T @ grad_input.reshape(-1, WIDTH)
    grad_dense += states[-1].T @ grad_logits
    grad_bias += grad_logits.sum(axis=0)
    np.add.at(grad_embeddings, steps, grad_input)
    grad_embeddings[PADDING_ID] = 0
    return -np.log(probs[np.arange(len(targets)), targets]).mean(), gradient


def _local_epoch(
    rows: pa.Table,
    features: Ragged,
    matrix: np.ndarray,
    rate: float,
    minibatch: int,
    seed: int,
) -> np.ndarray:
    """Train one epoch on a block and return its weight deltas, scaled by its example count."""
    indices = features.values.reshape(len(rows), -1)
    layer_indices = indices[0, :_LAYER_ROWS]
    padding_index = indices[0, _LAYER_ROWS]
    inputs = indices[:, -INPUT_LENGTH:]
    targets = rows["class_no"].to_numpy()
    token_ids = np.where(inputs == padding_index, PADDING_ID, inputs + 1)
    global_weights = np.concatenate(
        [matrix[layer_indices].ravel()[:_LAYER_SIZE], np.zeros(WIDTH), matrix.ravel()]
    )

    weights = global_weights.copy()
    moment1 = np.zeros_like(global_weights)
    moment2 = np.zeros_like(global_weights)
    rng = np.random.default_rng(seed)
    # Bucket texts by length so that one long text does not slow down a minibatch of short ones.
    order = np.lexsort([rng.random(len(rows)), np.count_nonzero(token_ids, axis=1)])
    for step, start in enumerate(
        rng.permutation(range(0, len(rows), minibatch)), start=1
    ):
        batch_indices = order[start : start + minibatch]
        _, gradient = loss_and_gradient(
            weights, token_ids[batch_indices], targets[batch_indices]
        )
        moment1 += (1 - _MEAN_DECAY) * (gradient - moment1)
        moment2 += (1 - _SQUARE_DECAY) * (gradient**2 - moment2)
        corrected_rate = (
            rate * np.sqrt(1 - _SQUARE_DECAY**step) / (1 - _MEAN_DECAY**step)
        )
        weights -= corrected_rate * moment1 / (np.sqrt(moment2) + 1e-8)

    delta = unpack_weights(weights - global_weights)[-1][1:]
    delta[layer_indices] = _as_layer_rows(weights - global_weights)
    return delta * len(rows)


def _as_layer_rows(weights: np.ndarray) -> np.ndarray:
    return np.pad(weights[:_LAYER_SIZE], (0, -_LAYER_SIZE % WIDTH)).reshape(-1, WIDTH)


def fit_network(
    examples: DataFrame,
    vocabulary: DataFrame,
    epochs: int = 5,
    rate: float = 0.002,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Train on valid examples and return the embeddings and layers of a ``RecurrentModel``.

    All weights are stored in one table, with one row per token. The layer weights are packed into
    a few rows with negative ids, which every example references.
    """
    spark = examples.sparkSession
    num_examples = examples.count()
    parallelism = min(
        num_examples // _FEWEST_PER_BLOCK, spark.sparkContext.defaultParallelism
    )
    num_blocks = max(1, parallelism, math.ceil(num_examples / _MOST_PER_BLOCK))
    minibatch = max(32, num_examples // num_blocks // _UPDATES_PER_EPOCH)
    shared_features = sequence(lit(-_LAYER_ROWS), lit(PADDING_ID))
    encoded = (
        Tokenizer(vocabulary)
        .encode(examples, "comment_text")
        .select(
            "example_id",
            concat(shared_features, "token_ids").alias("features"),
            class_index("sentiment").alias("class_no"),
        )
    )
    blocks = Blocks(encoded, "example_id", num_blocks)

    initial_rows = Ragged.from_matrix(
        np.vstack([_as_layer_rows(initial_weights(0, seed)), np.zeros(WIDTH)])
    )
    initial_table = pa.table(
        {
            "feature": range(-_LAYER_ROWS, PADDING_ID + 1),
            "vector": initial_rows.to_arrow(),
        }
    )
    weights = spark.createDataFrame(initial_table).union(
        vocabulary.select("token_id", lit([0.0] * WIDTH))
    )
    for epoch in range(1, epochs + 1 if num_examples else 0):
        local_epoch = partial(
            _local_epoch, rate=rate, minibatch=minibatch, seed=seed + epoch
        )
        delta_sums = blocks.add_up(weights, local_epoch, WIDTH)
        mean_deltas = delta_sums.withColumn(
            "vector", transform("vector", lambda total: total / num_examples)
        )
        updated_weights = (
            weights.union(mean_deltas)
            .groupBy("feature")
            .agg(vector_sum("vector", WIDTH).alias("vector"))
        )
        weights = checkpoint_dataframe(updated_weights)
        log.info("finished epoch %d of %d", epoch, epochs)

    layer_rows = sorted(weights.filter(col("feature") < 0).collect())
    *matrices, _ = unpack_weights(
        np.array([row.vector for row in layer_rows], np.float32).ravel()[:_LAYER_SIZE]
    )
    layers = {"layer": LAYERS, "weights": [matrix.ravel() for matrix in matrices]}
    embeddings = weights.filter(col("feature") > PADDING_ID).select(
        col("feature").alias("token_id"),
        col("vector").cast("array<float>").alias("embedding"),
    )
    return embeddings, spark.createDataFrame(pa.table(layers))


def train_sequence_model(
    spark: SparkSession,
    data_dir: str,
    home: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Train and save a recurrent network, then evaluate the saved model on held-out comments.

    Texts are tokenized with the deployed vocabulary, or the one saved at the path ``vocabulary``.
    """
    home = resolve_job_dir(spark, home)
    examples = read_table(spark, data_dir, "labelled_comments")
    if vocabulary is None:
        vocabulary_df = read_table(spark, data_dir, "tokenizer_words")
    else:
        vocabulary_df = load_table(spark, vocabulary).select("word", "token_id")
    embeddings, layers = fit_network(training_examples(examples), vocabulary_df)
    saved_model = RecurrentModel(
        save_table(vocabulary_df, home, "network/tokenizer_words"),
        save_table(embeddings, home, "network/token_weights"),
        save_table(layers, home, "network/network_layers"),
    )
    return classification_report(held_out(examples), saved_model)
