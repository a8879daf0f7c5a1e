"""Pack documents into training sequences in document ID order, minimizing padding and cut penalties."""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formline.llm.arrays import to_binary_array, concat_ranges
from formline.llm.tokens import TextEncoder, sort_in_corpus_order, tokenize_into_shards

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

# Number of candidate cuts per sequence length within a sentence that is too long to fit in one sequence.
_FORCED_CUTS = 64


@dataclass(frozen=True)
class CutPenalties:
    """Penalties, in padding tokens, for ending a sequence mid-document. Cuts at document boundaries cost nothing."""

    between_sentences: int = 16
    inside_sentence: int = 256


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    sequence_length: int = 4096,
    penalties: CutPenalties = CutPenalties(),
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Pack documents into sequences of at most `sequence_length` tokens, returning one row per document piece.

    Each row has the piece's token `ids` (little-endian uint32), its `start` within the document, its `length`, the
    document's token count `doc_tokens`, its `sequence_id` and its `offset` within that sequence. Every token belongs
    to exactly one piece, and sorting by `sequence_id` and `offset` reconstructs the corpus. Sequence IDs are
    increasing but not consecutive.

    Cuts are optimal within each shard of about `shard_bytes` of text; each shard boundary may add one extra sequence.
    Null or empty text produces only the end token. Duplicate rows are kept, rows with the same document ID are
    ordered by their token bytes, and null document IDs sort last. Long documents span as many sequences as needed.
    Other columns are dropped, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    dtype = encoder.dtype

    def pack_shard(shard: pa.Table) -> pa.Table:
        rows, token_ids, doc_offsets = sort_in_corpus_order(shard, dtype)
        breaks = rows["sentence_breaks"].combine_chunks()
        sentence_breaks = (
            breaks.flatten().to_numpy()
            + doc_offsets[breaks.value_parent_indices().to_numpy()]
        )
        cuts = find_optimal_cuts(
            *_candidate_cuts(doc_offsets, sentence_breaks, sequence_length, penalties),
            sequence_length
        )

        piece_offsets = np.union1d(doc_offsets, cuts)
        doc_idx, seq_idx = (
            np.searchsorted(starts, piece_offsets[:-1], "right") - 1
            for starts in (doc_offsets, cuts)
        )
        columns = {
            "doc_id": rows["doc_id"].take(doc_idx),
            "start": piece_offsets[:-1] - doc_offsets[doc_idx],
            "length": np.diff(piece_offsets),
            "ids": to_binary_array(token_ids.astype("<u4"), piece_offsets),
            "doc_tokens": np.diff(doc_offsets)[doc_idx],
            "sequence_id": rows["shard"][0].as_py() << 32 | seq_idx,
            "offset": piece_offsets[:-1] - cuts[seq_idx],
        }
        return pa.table(columns)

    return (
        tokenize_into_shards(docs, encoder, shard_bytes)
        .groupBy("shard")
        .applyInArrow(pack_shard, _PIECES_SCHEMA)
    )


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the cuts that minimize padding plus penalties, always including the first and last of `positions`.

    `positions` must be ascending, with adjacent values at most `max_length` apart. A sequence from i to j needs
    `max_length - positions[j] + positions[i]` padding tokens, so the best start for j is the one within range that
    minimizes `cost + position`. A monotonic queue gives this sliding-window minimum in amortized constant time.
    """
    queue = deque([(0, 0, int(positions[0]))])
    best_start = [0]
    for index, (position, penalty) in enumerate(
        zip(positions[1:].tolist(), penalties[1:].tolist()), start=1
    ):
        while queue[0][2] < position - max_length:
            queue.popleft()
        cost_plus_position = queue[0][0] + max_length + penalty
        best_start.append(queue[0][1])
        while queue and queue[-1][0] >= cost_plus_position:
            queue.pop()
        queue.append((cost_plus_position, index, position))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(best_start[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _candidate_cuts(
    doc_offsets: np.ndarray,
    sentence_breaks: np.ndarray,
    max_length: int,
    penalties: CutPenalties,
) -> tuple[np.ndarray, np.ndarray]:
    natural_cuts = np.sort(np.concatenate([doc_offsets, sentence_breaks]))
    gaps = np.diff(natural_cuts)
    stride = max(max_length // _FORCED_CUTS, 1)
    counts = np.where(gaps > max_length, (gaps - 1) // stride, 0)
    forced_cuts = np.repeat(natural_cuts[:-1], counts) + stride * concat_ranges(
        np.ones_like(counts), counts
    )

    cut_groups = [doc_offsets, sentence_breaks, forced_cuts]
    costs = np.repeat(
        [0, penalties.between_sentences, penalties.inside_sentence],
        [len(group) for group in cut_groups],
    )
    positions = np.concatenate(cut_groups)
    order = np.argsort(positions)
    return positions[order], costs[order]
