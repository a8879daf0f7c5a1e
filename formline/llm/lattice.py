"""Word probabilities under a unigram subword model, marginalized over all segmentations (Kudo, 2018).

The lattice is built over UTF-8 bytes. Every byte is a piece, so every word has a segmentation. Computation is
vectorized across words, one byte position at a time. Very long words are split into blocks and vectorized across those.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from formline.llm.arrays import get_bytes_and_offsets

# For vocabularies that only provide ranks, the piece with rank r gets weight 1 / (r + _ZIPF_SHIFT).
_ZIPF_SHIFT = 10

# Words with more lattice nodes than this are processed in blocks. This does not affect the results.
_LONG_WORD_THRESHOLD = 2**12


def read_vocabulary(model_file: str) -> dict[bytes, float]:
    """Load piece probabilities from a SentencePiece model, replacing the word boundary marker with a space.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank
    the pieces, so they are converted to probabilities using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    ranks = np.argsort(np.argsort(-scores, kind="stable"))
    weights = (
        1 / (ranks + _ZIPF_SHIFT)
        if np.array_equal(scores, scores.round())
        else np.exp(scores)
    )
    pieces = [
        model.id_to_piece(piece_id).replace("▁", " ").encode() for piece_id in ids
    ]
    return dict(zip(pieces, weights / weights.sum()))


class Lattice:
    """Segmentation lattice backed by a trie of pieces. Missing bytes get the vocabulary's minimum probability.

    Methods take `log_weights`, the natural log probability of each entry in `pieces`, and an array of words, each
    implicitly prefixed with a space. Memory usage is about 400 times the size of the words in bytes.
    """

    def __init__(self, vocabulary: Mapping[bytes, float]):
        weights = dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(vocabulary.values())
        ) | dict(vocabulary)
        self.pieces = list(weights)
        self.prior = np.array(list(weights.values())) / sum(weights.values())

        children = defaultdict(lambda: len(children) + 1)
        node_to_piece = {}
        for piece_id, piece in enumerate(self.pieces):
            node = 0
            for byte in piece:
                node = children[node << 8 | byte]
            node_to_piece[node] = piece_id
        self._links, self._children = np.array(
            [*sorted(children.items()), (np.iinfo(np.int64).max, 0)]
        ).T.copy()
        self._piece_at = np.full(len(children) + 1, len(self.pieces), np.int32)
        self._piece_at[list(node_to_piece)] = list(node_to_piece.values())

    def log_probabilities(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's marginal probability."""
        edges, offsets = self._edges(words)
        return self._forward(edges, offsets, np.append(log_weights, -np.inf))[
            offsets[1:] - 1
        ]

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting the words by `counts`."""
        edges, offsets = self._edges(words)
        log_weights = np.append(log_weights, -np.inf)
        forward = self._forward(edges, offsets, log_weights)
        node_counts = np.zeros(len(forward))
        edge_counts = np.zeros(edges.shape)
        node_counts[offsets[1:] - 1] = counts
        for nodes, sources in _iter_steps(offsets, len(edges), backwards=True):
            terms = forward[sources] + log_weights[edges[: len(sources), nodes]]
            edge_counts[: len(sources), nodes] = contributions = node_counts[
                nodes
            ] * np.exp(terms - forward[nodes])
            node_counts[sources] += contributions
        for word_idx, nodes, weights in _iter_long_words(edges, offsets, log_weights):
            backward = _scan(
                np.stack([np.roll(row[::-1], lag) for lag, row in enumerate(weights)])
            )[::-1]
            normalized_backward = np.append(backward[1:], 0) - backward[0]
            for lag, row in enumerate(weights):
                source_forward = forward.take(
                    np.arange(nodes.start, nodes.stop) - lag - 1, mode="clip"
                )
                edge_counts[lag, nodes] = counts[word_idx] * np.exp(
                    source_forward + row + normalized_backward
                )
        return np.bincount(edges.ravel(), edge_counts.ravel(), len(log_weights))[:-1]

    def _edges(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return piece ids by length and end node, and word offsets. A word has a start node plus one node per byte."""
        # 0xFF never occurs in UTF-8, so using it as a separator stops pieces from matching across words.
        data, offsets = get_bytes_and_offsets(
            pc.binary_replace_slice(words.cast(pa.binary()), 0, 0, b"\xff ")
        )
        edges = []
        positions = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(positions):
            links = nodes << 8 | data[positions]
            link_indices = np.searchsorted(self._links, links)
            matched = np.flatnonzero(self._links[link_indices] == links)
            positions = positions[matched]
            nodes = self._children[link_indices[matched]]
            edges.append(np.full(len(data), len(self.pieces), np.int32))
            edges[-1][positions] = self._piece_at[nodes]
            positions = positions[positions + 1 < len(data)] + 1
            nodes = nodes[: len(positions)]
        return np.array(edges, np.int32), offsets

    def _forward(
        self, edges: np.ndarray, offsets: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        forward = np.zeros(offsets[-1])
        for nodes, sources in _iter_steps(offsets, len(edges)):
            forward[nodes] = _logsumexp(
                forward[sources] + log_weights[edges[: len(sources), nodes]]
            )
        for _, nodes, weights in _iter_long_words(edges, offsets, log_weights):
            forward[nodes] = _scan(weights)
        return forward


def _iter_steps(
    offsets: np.ndarray, max_piece_len: int, backwards: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each position n, yield the n-th node of every short word that has one, and its possible predecessors."""
    sizes = np.diff(offsets)
    sizes[sizes > _LONG_WORD_THRESHOLD] = 0
    order = np.argsort(sizes, kind="stable")
    starts, sizes = offsets[order], sizes[order]
    positions = range(1, sizes.max(initial=0))
    for position in reversed(positions) if backwards else positions:
        nodes = starts[sizes.searchsorted(position, "right") :] + position
        yield nodes, nodes - np.arange(1, min(position, max_piece_len) + 1)[:, None]


def _iter_long_words(
    edges: np.ndarray, offsets: np.ndarray, log_weights: np.ndarray
) -> Iterator[tuple]:
    """Yield each long word's index, its nodes excluding the start, and the log weights of their incoming edges."""
    for word_idx in np.flatnonzero(np.diff(offsets) > _LONG_WORD_THRESHOLD):
        nodes = slice(offsets[word_idx] + 1, offsets[word_idx + 1])
        max_piece_len = (
            np.flatnonzero((edges[:, nodes] < len(log_weights) - 1).any(axis=1))[-1] + 1
        )
        yield word_idx, nodes, log_weights[edges[:max_piece_len, nodes]]


def _scan(weights: np.ndarray) -> np.ndarray:
    """Compute the forward values for one word of length n with a blocked scan, in O(sqrt(n)) vectorized steps.

    A block's output is linear in the values of the few nodes before it, so each block is first run on every basis
    vector to get its transfer matrix. Chaining the matrices gives each block's initial state for a second pass.
    """
    max_piece_len, size = weights.shape
    width = isqrt(size) + 1
    blocks = (
        np.pad(weights, [(0, 0), (0, width**2 - size)])
        .reshape(max_piece_len, width, width)
        .transpose(2, 0, 1)
    )

    def scan_blocks(state: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        state, history = list(state), []
        for step in blocks:
            lags = np.flatnonzero(np.isfinite(step).any(axis=1))
            state = [
                _logsumexp(np.stack([state[lag] + step[lag] for lag in lags])),
                *state[:-1],
            ]
            history.append(state[0][0].copy())
        return np.stack(state), history

    log_identity = np.where(np.eye(max_piece_len), 0, -np.inf)
    transfers = scan_blocks(np.repeat(log_identity[..., None], width, axis=2))[0]
    initial_states = [log_identity[0]]
    for transfer in transfers.T[:-1]:
        initial_states.append(_logsumexp(transfer + initial_states[-1][:, None]))
    return np.stack(
        scan_blocks(np.stack(initial_states, axis=1)[:, None])[1], axis=1
    ).ravel()[:size]


def _logsumexp(terms: np.ndarray) -> np.ndarray:
    max_term = terms.max(axis=0, initial=np.finfo(float).min)
    with np.errstate(divide="ignore"):
        return max_term + np.log(np.exp(terms - max_term).sum(axis=0))
