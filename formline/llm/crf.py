"""A linear-chain conditional random field (Lafferty et al., 2001) in NumPy, for data with one dominant tag.

Each token is a row of feature ids. Its emission score for a tag is the sum of the feature weights of all tokens in
its context window, and a tag sequence adds a transition weight for each adjacent pair. Tag 0 means outside any span
and also serves as the start and end state of each sequence. Feature 0 is the padding beyond a sequence's ends.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formline.llm.arrays import batch_slices, prefix_sums, concat_ranges, splitmix64

_TOKENS_PER_BATCH = 2**16


@dataclass(frozen=True)
class CrfSettings:
    """Context window size (`reach` tokens on each side) and training hyperparameters.

    `max_transition` clips the transition weights. The lower it is, the more tokens `decode` can prune before Viterbi.
    """

    reach: int = 3
    steps: int = 300
    batch_chains: int = 64
    learning_rate: float = 0.4
    penalty: float = 1e-4
    max_transition: float = 1.5
    seed: int = 0


class ChainCrf:
    """A linear-chain CRF. Methods take concatenated `tokens`, where sequence `i` spans `bounds[i]:bounds[i + 1]`."""

    def __init__(
        self, num_features: int, tags: int, settings: CrfSettings = CrfSettings()
    ):
        self.settings = settings
        self.weights = np.zeros((2 * settings.reach + 1, num_features, tags))
        self.transitions = np.zeros((tags, tags))

    def fit(
        self, tokens: np.ndarray, bounds: np.ndarray, tags: np.ndarray
    ) -> "ChainCrf":
        """Maximise the L2-regularised log likelihood of `tags` with mini-batch AdaGrad. Sequences must be non-empty."""
        rng = np.random.default_rng(self.settings.seed)
        clip_value = self.settings.max_transition
        params = [self.weights, self.transitions]
        lengths = np.diff(bounds)
        accumulators = [np.full_like(param, 1e-3) for param in params]
        for _ in range(self.settings.steps if len(tokens) else 0):
            batch = rng.integers(len(lengths), size=self.settings.batch_chains)
            positions = concat_ranges(bounds[batch], lengths[batch])
            _, *grads = self.gradients(
                tokens[positions], prefix_sums(lengths[batch]), tags[positions]
            )
            for param, accumulator, grad in zip(params, accumulators, grads):
                grad = grad / len(batch) + self.settings.penalty * param
                accumulator += grad**2
                param -= self.settings.learning_rate * grad / np.sqrt(accumulator)
            np.clip(self.transitions, -clip_value, clip_value, out=self.transitions)
        return self

    def gradients(
        self, tokens: np.ndarray, bounds: np.ndarray, tags: np.ndarray
    ) -> tuple:
        """Return the negative log likelihood of `tags` and its gradients for the weights and the transitions."""
        padded, positions = self._apart(tokens, bounds)
        windows = [padded[positions + offset] for offset in self._offsets]
        scores = sum(
            weights[window].sum(axis=1)
            for weights, window in zip(self.weights, windows)
        )
        log_partition, score_grads, transition_grads = forward_backward(
            scores, self.transitions, bounds
        )

        path = np.append(np.insert(tags, bounds[:-1], 0), 0)
        gold_indices = (np.arange(len(tags)), tags)
        loss = (
            log_partition
            - scores[gold_indices].sum()
            - self.transitions[path[:-1], path[1:]].sum()
        )
        score_grads[gold_indices] -= 1
        np.subtract.at(transition_grads, (path[:-1], path[1:]), 1)
        feature_grads = np.repeat(score_grads.T, tokens.shape[1], axis=1)
        num_features = self.weights.shape[1]
        weight_grads = [
            [np.bincount(ids.ravel(), grads, num_features) for grads in feature_grads]
            for ids in windows
        ]
        return loss, np.array(weight_grads).transpose(0, 2, 1), transition_grads

    def decode(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the most likely tags for each sequence.

        If a token's outside score leads by more than any two transitions can offset, it is outside on the best path.
        Pruning these tokens splits a sequence of any length into short runs, which are Viterbi-decoded in batches.
        """
        padded, positions = self._apart(tokens, bounds)
        unique_tokens, codes = _distinct_rows(padded)
        scores = self.weights[:, unique_tokens].sum(axis=2)
        margins = scores[..., 1:] - scores[..., :1]
        in_gain = self.transitions[:, 1:] - self.transitions[:, :1]
        out_gain = self.transitions[1:] - self.transitions[:1]
        margins[self.settings.reach] += in_gain.max(axis=0) + out_gain.max(axis=1)
        num_windows = len(codes) - 2 * self.settings.reach
        max_margins = margins.max(axis=2, initial=-np.inf)
        max_gain = sum(
            margin.take(codes[shift : shift + num_windows])
            for shift, margin in enumerate(max_margins)
        )

        tags = np.zeros(len(tokens), np.int64)
        unpruned = np.flatnonzero(max_gain[positions - self.settings.reach] >= 0)
        runs = np.append(
            np.flatnonzero(np.diff(positions[unpruned], prepend=-2) > 1), len(unpruned)
        )
        for batch in batch_slices(np.diff(runs), _TOKENS_PER_BATCH):
            indices = unpruned[runs[batch.start] : runs[batch.stop]]
            emissions = sum(
                table[codes[positions[indices] + offset]]
                for table, offset in zip(scores, self._offsets)
            )
            tags[indices] = viterbi(
                emissions,
                self.transitions,
                runs[batch.start : batch.stop + 1] - runs[batch.start],
            )
        return tags

    @property
    def _offsets(self) -> range:
        return range(-self.settings.reach, self.settings.reach + 1)

    def _apart(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad sequences so no token's window reaches another one. Return the array and each token's position."""
        gap = self.settings.reach + 1
        positions = np.arange(len(tokens)) + np.repeat(
            gap * np.arange(1, len(bounds)), np.diff(bounds)
        )
        padded = np.zeros(
            (len(tokens) + gap * (len(bounds) + 1), tokens.shape[1]), tokens.dtype
        )
        padded[positions] = tokens
        return padded, positions


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return the best path from tag 0 back to tag 0 for each non-empty sequence, vectorised across sequences."""
    best_scores = scores.copy()
    steps = list(_iter_time_steps(bounds))
    best_scores[bounds[:-1]] += transitions[0]
    for positions in steps:
        best_scores[positions] += (
            best_scores[positions - 1, :, None] + transitions
        ).max(axis=1)
    tags = np.zeros(len(scores), np.int64)
    tags[bounds[1:] - 1] = (best_scores[bounds[1:] - 1] + transitions[:, 0]).argmax(
        axis=1
    )
    for positions in reversed(steps):
        tags[positions - 1] = (
            best_scores[positions - 1] + transitions.T[tags[positions]]
        ).argmax(axis=1)
    return tags


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, bounds: np.ndarray
) -> tuple:
    """Return the total log partition function, per-token tag marginals and expected transition counts."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_transitions = np.exp(transitions)
    weights = np.exp(scores - max_scores)
    steps = list(_iter_time_steps(bounds))
    starts = bounds[:-1]
    ends = bounds[1:] - 1
    weights[starts] *= exp_transitions[0]
    weights[ends] *= exp_transitions[:, 0]
    scale_factors = weights.sum(axis=1, keepdims=True)
    forward = weights / scale_factors
    backward = np.ones_like(weights)
    expected_counts = np.zeros_like(exp_transitions)
    for positions in steps:
        forward_message = forward[positions - 1] @ exp_transitions * weights[positions]
        scale_factors[positions] = forward_message.sum(axis=1, keepdims=True)
        forward[positions] = forward_message / scale_factors[positions]
    for positions in reversed(steps):
        backward_message = (
            weights[positions] * backward[positions] / scale_factors[positions]
        )
        backward[positions - 1] = backward_message @ exp_transitions.T
        expected_counts += forward[positions - 1].T @ backward_message * exp_transitions
    marginals = forward * backward
    expected_counts[0] += marginals[starts].sum(axis=0)
    expected_counts[:, 0] += marginals[ends].sum(axis=0)
    return (np.log(scale_factors) + max_scores).sum(), marginals, expected_counts


def _iter_time_steps(bounds: np.ndarray) -> Iterator[np.ndarray]:
    """For each time step after the first, yield its token position in every sequence that is long enough."""
    lengths = np.diff(bounds)
    order = np.argsort(lengths, kind="stable")
    starts, lengths = bounds[order], lengths[order]
    for offset in range(1, lengths.max(initial=0)):
        yield starts[lengths.searchsorted(offset, "right") :] + offset


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = splitmix64(hashes) + column.astype(np.uint64)
    encoded = pa.array(hashes).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(rows))
    return rows[unique_indices], codes
