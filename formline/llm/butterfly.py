"""Boolean queries on keys shared across corpus blocks, routed through a butterfly network to avoid small messages.

Keys are split into as many partitions as there are blocks. A direct all-to-all exchange would need a quadratic number
of messages, which at scale would hold one key each. Keys are therefore routed over several hops. Each hop resolves one
digit of the partition id and deduplicates keys, and results return along the same route as one bit per key. Every node
sends and receives at most `fan_out` messages per hop and holds about one block's worth of keys; a key that occurs in
every block reaches its partition `fan_out` times.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formline.llm.arrays import (
    to_binary_array,
    prefix_sums,
    concat_ranges,
    get_bytes_and_offsets,
    run_starts,
)

MESSAGE_SCHEMA = "node long, sender long, entries long, payload binary"


class RecordQuery(ABC):
    """A boolean query over records stored as rows of a structured array."""

    @abstractmethod
    def layout(self, is_last_hop: bool) -> np.dtype:
        """Return the dtype used to serialise records."""

    @abstractmethod
    def slices(self, records: np.ndarray, num_partitions: int) -> np.ndarray:
        """Return the partition id of each record."""

    @abstractmethod
    def merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return one record per key, sorted by partition, and each input record's index in that result."""

    @abstractmethod
    def answer(self, records: np.ndarray) -> np.ndarray:
        """Evaluate the query for each record of a complete partition."""

    def pass_back(self, records: np.ndarray, results: np.ndarray) -> np.ndarray:
        """Map the results for the merged records back to the input records."""
        return results[self.merge(records)[1]]


@dataclass(frozen=True)
class Butterfly:
    """A butterfly network connecting `fan_out ** hops` blocks to the same number of partitions."""

    fan_out: int
    hops: int

    @classmethod
    def spanning(cls, num_blocks: int, max_fan_out: int) -> "Butterfly":
        """Return the network that covers `num_blocks` with the fewest hops, then the smallest fan-out."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= num_blocks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= num_blocks), hops
        )

    @property
    def size(self) -> int:
        return self.fan_out**self.hops

    def send(
        self, query: RecordQuery, node: int, records: np.ndarray, hop: int = 0
    ) -> pa.Table:
        """Merge a node's records by key and build its outgoing messages for this hop."""
        merged = query.merge(records)[0]
        stride = self.fan_out ** (self.hops - hop - 1)
        digits = query.slices(merged, self.size) // stride % self.fan_out
        starts = np.flatnonzero(run_starts(digits))
        offsets = np.append(starts, len(merged))
        columns = {
            "node": node + (digits[starts] - node // stride % self.fan_out) * stride,
            "sender": np.full(len(starts), node),
            "entries": np.diff(offsets),
            "payload": to_binary_array(
                merged.astype(query.layout(hop == self.hops - 1)), offsets
            ),
        }
        return pa.table(columns)

    def ask(self, query: RecordQuery, messages: DataFrame, hop: int = 0) -> DataFrame:
        """Route the `messages` built by `send` and return the replies, each addressed to the original sender."""
        record_dtype = query.layout(hop == self.hops - 1)

        def decode_records(inbox: pa.Table) -> np.ndarray:
            return _extract_payloads(inbox)[0].view(record_dtype)

        def evaluate_query(inbox: pa.Table) -> pa.Table:
            return _build_replies(inbox, query.answer(decode_records(inbox)))

        def forward_records(inbox: pa.Table) -> pa.Table:
            return self.send(
                query, inbox["node"][0].as_py(), decode_records(inbox), hop + 1
            )

        def relay_replies(inbox: pa.Table, replies: pa.Table) -> pa.Table:
            return _build_replies(
                inbox, decode_replies(query, decode_records(inbox), replies)
            )

        inboxes = messages.groupBy("node")
        if hop == self.hops - 1:
            return inboxes.applyInArrow(evaluate_query, MESSAGE_SCHEMA)
        next_hop_replies = self.ask(
            query, inboxes.applyInArrow(forward_records, MESSAGE_SCHEMA), hop + 1
        )
        return inboxes.cogroup(next_hop_replies.groupBy("node")).applyInArrow(
            relay_replies, MESSAGE_SCHEMA
        )


def decode_replies(
    query: RecordQuery, records: np.ndarray, replies: pa.Table
) -> np.ndarray:
    """Decode the bit-packed replies to a node into one result for each record it sent."""
    replies = replies.sort_by("sender")
    data, byte_offsets = _extract_payloads(replies)
    bit_positions = concat_ranges(8 * byte_offsets[:-1], replies["entries"].to_numpy())
    return query.pass_back(records, np.unpackbits(data).view(bool)[bit_positions])


def _extract_payloads(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return get_bytes_and_offsets(messages["payload"].combine_chunks().cast(pa.binary()))


def _build_replies(inbox: pa.Table, results: np.ndarray) -> pa.Table:
    lengths = inbox["entries"].to_numpy()
    byte_offsets = prefix_sums((lengths + 7) // 8)
    padded = np.zeros(8 * byte_offsets[-1], bool)
    padded[concat_ranges(8 * byte_offsets[:-1], lengths)] = results
    payload = to_binary_array(np.packbits(padded), byte_offsets)
    return pa.table(
        {
            "node": inbox["sender"],
            "sender": inbox["node"],
            "entries": lengths,
            "payload": payload,
        }
    )
