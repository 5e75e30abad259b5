"""NumPy training and inference routines that a task runs on one batch of the sequence model.

The encoder mean-pools the input token embeddings. The decoder predicts each target token from
that context vector, the previous token and the position. All weights are stored in one matrix
with a row per token: three embeddings (input, previous token and output), a position weight
and an output bias.
"""

import numpy as np

from corpusmill.functions.sequences import BOS_ID, EOS_ID, PAD_ID, UNK_ID

_POSITION_SCALE = 4


def weights_per_token(width: int) -> int:
    """Return the number of weights per token for the given embedding width."""
    return 3 * width + 2


def train_step(
    weights: np.ndarray,
    grad_sq_sums: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    negatives: np.ndarray,
    learning_rate: float,
    n_tokens: int | None = None,
) -> None:
    """Apply one in-place Adagrad update using a sampled softmax.

    The softmax covers the batch's target tokens and the uniformly sampled ``negatives``.
    Pass the vocabulary size as ``n_tokens`` if ``weights`` holds only a subset of the vocabulary.
    """
    input_emb, prev_emb, output_emb = _split_weights(weights)
    rows, steps = np.nonzero(targets[:, 1:] != PAD_ID)
    prev_ids = targets[rows, steps]
    target_ids = targets[rows, steps + 1]
    hidden = _decoder_features(
        _encode(input_emb, inputs)[rows], prev_emb[prev_ids], steps
    )

    positives, labels = np.unique(target_ids, return_inverse=True)
    negatives = np.setdiff1d(negatives, positives)
    candidates = np.concatenate([positives, negatives])
    logits = hidden @ output_emb[candidates].T
    if len(negatives):
        n_absent = (n_tokens or len(weights)) - len(positives)
        logits[:, len(positives) :] += np.log(n_absent / len(negatives))
    grad_logits = np.exp(logits - _log_sum_exp(logits)[:, None])
    grad_logits[np.arange(len(labels)), labels] -= 1

    grad_hidden = (grad_logits @ output_emb[candidates] * (1 - hidden**2))[:, :-2]
    grad_context = _segment_sum(rows, grad_hidden, len(inputs)) / _lengths(inputs)
    input_rows, input_cols = np.nonzero(inputs != PAD_ID)
    gradients = (
        (inputs[input_rows, input_cols], grad_context[input_rows]),
        (prev_ids, grad_hidden),
        (candidates, grad_logits.T @ hidden),
    )
    for param, sq_sum, (tokens, gradient) in zip(
        _split_weights(weights), _split_weights(grad_sq_sums), gradients
    ):
        tokens, segment_ids = np.unique(tokens, return_inverse=True)
        gradient = _segment_sum(segment_ids, gradient, len(tokens))
        sq_sum[tokens] += gradient**2
        param[tokens] -= learning_rate * gradient / np.sqrt(1 + sq_sum[tokens])


def compute_losses(
    weights: np.ndarray, inputs: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each pair's mean cross-entropy per target token, over the full vocabulary."""
    input_emb, prev_emb, output_emb = _split_weights(weights)
    losses = np.empty(len(inputs))
    for row, (context, target) in enumerate(zip(_encode(input_emb, inputs), targets)):
        (steps,) = np.nonzero(target[1:] != PAD_ID)
        logits = (
            _decoder_features(context, prev_emb[target[steps]], steps) @ output_emb.T
        )
        target_logits = logits[np.arange(len(steps)), target[steps + 1]]
        losses[row] = (_log_sum_exp(logits) - target_logits).mean()
    return losses


def generate(weights: np.ndarray, inputs: np.ndarray, length: int) -> np.ndarray:
    """Greedily decode each input until EOS, padding or truncating the output to ``length``.

    The unknown token is never generated, and repeated bigrams are blocked to prevent loops.
    """
    input_emb, prev_emb, output_emb = _split_weights(weights)
    context = _encode(input_emb, inputs)
    ids = np.full((len(inputs), length), PAD_ID, np.int32)
    ids[:, 0] = BOS_ID
    unfinished = np.arange(len(inputs))
    for step in range(1, length):
        prefix = ids[unfinished, :step]
        logits = (
            _decoder_features(context[unfinished], prev_emb[prefix[:, -1]], step - 1)
            @ output_emb.T
        )
        logits[:, [PAD_ID, UNK_ID, BOS_ID]] = -np.inf
        rows, cols = np.nonzero(prefix[:, :-1] == prefix[:, -1:])
        logits[rows, prefix[rows, cols + 1]] = -np.inf
        ids[unfinished, step] = logits.argmax(axis=1)
        unfinished = unfinished[ids[unfinished, step] != EOS_ID]
    return ids


def _split_weights(weights: np.ndarray) -> list[np.ndarray]:
    width = weights.shape[1] // 3
    return np.split(weights, [width, 2 * width], axis=1)


def _lengths(inputs: np.ndarray) -> np.ndarray:
    return (inputs != PAD_ID).sum(axis=1, keepdims=True, dtype=np.float32)


def _encode(input_emb: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return input_emb[inputs].sum(
        axis=1, where=(inputs != PAD_ID)[:, :, None]
    ) / _lengths(inputs)


def _decoder_features(
    context: np.ndarray, prev_emb: np.ndarray, position: np.ndarray | int
) -> np.ndarray:
    """Return the decoder's hidden state followed by a position feature and a bias column of ones."""
    hidden = np.pad(np.tanh(context + prev_emb), ((0, 0), (0, 2)), constant_values=1)
    hidden[:, -2] = np.log1p(position) / _POSITION_SCALE
    return hidden


def _log_sum_exp(logits: np.ndarray) -> np.ndarray:
    row_max = logits.max(axis=1)
    return row_max + np.log(np.exp(logits - row_max[:, None]).sum(axis=1))


def _segment_sum(
    segment_ids: np.ndarray, values: np.ndarray, n_segments: int
) -> np.ndarray:
    sums = np.zeros((n_segments, values.shape[1]), values.dtype)
    np.add.at(sums, segment_ids, values)
    return sums
