"""Removing passages that an earlier document holds, with a count-min sketch in front of the exact grouping.

Most windows of words occur once, and shipping a fingerprint and an id for each would cost several times the text.
A sketch rules them out for five bytes each. One of fixed size would fill up, so it is cut by hash into as many
slices as there are blocks of documents, and is never collected or broadcast:

1. Each block sends its own sketch, in sparse form, to the slices.
2. Each slice adds the sketches up and answers, with a bit per entry, what it estimates to occur twice.
   Estimates are never too low, so no repeat is lost.
3. Each block sends the 128-bit fingerprints of just those windows, each once, with its least id for it.
4. Each slice groups them exactly and answers, with a bit per fingerprint, whether another block has a smaller id.
5. Each block cuts its texts.

The documents are shuffled once. Sketches and fingerprints are merged on their way, through a `Butterfly`.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from formline.llm import arrays
from formline.llm.butterfly import (
    MESSAGE_SCHEMA,
    Butterfly,
    RecordQuery,
    decode_replies,
)
from formline.llm.frames import unwrap_rows, wrap_rows

# With these, about one unrepeated window in a hundred gets past the sketch.
SKETCH_ROWS = 3
COUNTERS_PER_ENTRY = 4

_RESULT_SCHEMA = "text string, n_words long, n_removed long"


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    block_bytes: int = 2**22,
    max_fan_out: int = 2**13,
) -> DataFrame:
    """Remove from `text` each word covered by `window` words in a row that a document with a smaller id also has.

    Windows are judged on the input and words are compared unchanged. A word goes with the white space after it;
    the rest of the layout stays. Returns every row, with `n_words` and `n_removed`.

    A null text stays null and has no words. A null id counts as the greatest. Rows that share an id do not affect
    each other, a passage repeated only inside one text stays, and no rows give no rows. A task holds one block,
    about `block_bytes` of whole texts, and needs some twenty times that in memory. It sends at most `max_fan_out`
    messages, so the default takes one hop up to 32 GiB of text and two up to 256 TiB. Each hop shuffles the
    sketches and fingerprints once more.
    """
    if window < 1 or max_fan_out < 2:
        raise ValueError("window must be at least 1, and max_fan_out at least 2")
    size = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0]
        or 1
    )
    routes = Butterfly.spanning(ceil(size / block_bytes), max_fan_out)

    def sketch(block: pa.Table) -> pa.Table:
        return _Block(block, window, routes).sketch()

    def claim(block: pa.Table, estimates: pa.Table) -> pa.Table:
        return _Block(block, window, routes).claim(estimates)

    def cut(block: pa.Table, replies: pa.Table) -> pa.Table:
        is_verdict = pc.field("is_verdict")
        return _Block(block, window, routes).cut(
            replies.filter(~is_verdict), replies.filter(is_verdict)
        )

    home = F.pmod(F.xxhash64("doc_id", "text"), F.lit(routes.size)).alias("block")
    rows = wrap_rows(docs, home, F.col("doc_id").cast("long"), "text")
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    blocks = rows.groupBy("block")

    # The estimates are needed twice, and as a shuffle of their own they are computed once.
    estimates = routes.ask(
        _MayRepeatQuery(), blocks.applyInArrow(sketch, MESSAGE_SCHEMA)
    ).repartition("node")
    claims = blocks.cogroup(estimates.groupBy("node")).applyInArrow(
        claim, MESSAGE_SCHEMA
    )
    verdicts = routes.ask(_EarlierOccurrenceQuery(), claims).withColumn(
        "is_verdict", F.lit(True)
    )
    replies = verdicts.union(estimates.withColumn("is_verdict", F.lit(False)))
    results = StructType.fromDDL(_RESULT_SCHEMA)
    done = blocks.cogroup(replies.groupBy("node")).applyInArrow(
        cut, StructType([rows.schema["row"], *results])
    )
    return unwrap_rows(done, **{name: F.col(name) for name in results.names})


def count_min(addresses: np.ndarray, counts: np.ndarray, width: int) -> np.ndarray:
    """Add sparse sketch entries into one table of `width` counters a row, and read back each entry's estimate.

    An address is 32 bits of a key's hash. It decides the key's counter in every row.
    """
    estimates = np.full(len(addresses), np.inf)
    for row in range(SKETCH_ROWS):
        counters = _scale_hashes(
            arrays.splitmix64(addresses.astype(np.uint64) | (row + 1) << 32), width
        )
        np.minimum(
            estimates, np.bincount(counters, counts, width)[counters], out=estimates
        )
    return estimates


class _MayRepeatQuery(RecordQuery):
    """Whether the sketch estimates that an entry occurs twice. An entry is a slice and 32 bits of an address in it."""

    def layout(self, is_last_hop: bool = False) -> np.dtype:
        return np.dtype([("entry", "<u4" if is_last_hop else "<i8"), ("count", "u1")])

    def slices(self, records: np.ndarray, total: int) -> np.ndarray:
        return records["entry"] >> 32

    def merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        entries, places = np.unique(records["entry"], return_inverse=True)
        return (
            _build_records(
                self.layout(),
                entries,
                np.bincount(places, records["count"]).clip(max=255),
            ),
            places,
        )

    def answer(self, records: np.ndarray) -> np.ndarray:
        return (
            count_min(
                records["entry"], records["count"], COUNTERS_PER_ENTRY * len(records)
            )
            > 1
        )


class _EarlierOccurrenceQuery(RecordQuery):
    """Whether a fingerprint also occurs with a smaller id."""

    def layout(self, is_last_hop: bool = False) -> np.dtype:
        return np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8")])

    def slices(self, records: np.ndarray, total: int) -> np.ndarray:
        return _scale_hashes(records["high"], total)

    def merge(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort([records["doc_id"], records["low"], records["high"]])
        places = np.empty(len(records), int)
        is_first = arrays.run_starts(records["high"][order]) | arrays.run_starts(
            records["low"][order]
        )
        places[order] = np.cumsum(is_first) - 1
        return records[order[is_first]], places

    def answer(self, records: np.ndarray) -> np.ndarray:
        return self.pass_back(records, np.zeros(len(records), bool))

    def pass_back(self, records: np.ndarray, answers: np.ndarray) -> np.ndarray:
        firsts, places = self.merge(records)
        return answers[places] | (records["doc_id"] > firsts["doc_id"][places])


class _Block:
    """The windows of one block. Every pass derives the same merged records from them, whatever the order of rows."""

    def __init__(self, rows: pa.Table, window: int, routes: Butterfly):
        self.rows = rows
        self.window = window
        self.routes = routes
        self.number = rows["block"][0].as_py()
        self.texts = arrays.to_contiguous_array(rows["text"])
        self.words = arrays.split_words(self.texts)
        owners = self.words.owners
        self.starts = np.flatnonzero(
            np.arange(len(owners)) + window <= self.words.bounds[owners + 1]
        )
        self.doc_ids = (
            rows["doc_id"]
            .fill_null(np.iinfo(np.int64).max)
            .to_numpy()[owners[self.starts]]
        )
        halves = arrays.hash_strings(self.words.vocabulary).T
        self.high, self.low = (
            arrays.window_hashes(half[self.words.codes], window)[self.starts]
            for half in halves
        )
        entries = _scale_hashes(self.high, routes.size) << 32 | (
            self.high & 0xFFFFFFFF
        ).astype(np.int64)
        self.entries = _build_records(_MayRepeatQuery().layout(), entries, 1)

    def sketch(self) -> pa.Table:
        return self.routes.send(_MayRepeatQuery(), self.number, self.entries)

    def claim(self, estimates: pa.Table) -> pa.Table:
        return self.routes.send(
            _EarlierOccurrenceQuery(), self.number, self._suspects(estimates)[1]
        )

    def cut(self, estimates: pa.Table, verdicts: pa.Table) -> pa.Table:
        windows, claims = self._suspects(estimates)
        starts = self.starts[
            windows[decode_replies(_EarlierOccurrenceQuery(), claims, verdicts)]
        ]
        removed = arrays.span_coverage_mask(
            starts, starts + self.window, len(self.words.codes)
        )
        # With a mask in several chunks, `if_else` gives the later texts wrong offsets.
        has_text = self.rows["text"].is_valid().combine_chunks()
        columns = {
            "row": self.rows["row"],
            "text": pc.if_else(has_text, _remove_words(self.texts, removed), None),
            "n_words": self.words.lengths,
            "n_removed": self.words.total(removed),
        }
        return pa.table(columns)

    def _suspects(self, estimates: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The windows estimated to repeat, and their fingerprints and ids."""
        windows = np.flatnonzero(
            decode_replies(_MayRepeatQuery(), self.entries, estimates)
        )
        return windows, _build_records(
            _EarlierOccurrenceQuery().layout(),
            self.high[windows],
            self.low[windows],
            self.doc_ids[windows],
        )


def _build_records(layout: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), layout)
    for name, column in zip(layout.names, columns):
        records[name] = column
    return records


def _scale_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Map hashes evenly onto 0 to `size` - 1, keeping their order."""
    return ((hashes >> 32) * np.uint64(size) >> 32).astype(np.int64)


def _remove_words(texts: pa.Array, removed: np.ndarray) -> pa.Array:
    data, bounds = arrays.get_bytes_and_offsets(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    opens_text = np.zeros(len(data) + 1, bool)
    opens_text[bounds] = True
    opens_word = ~is_space & (opens_text[:-1] | np.roll(is_space, 1))

    edges = np.append(np.flatnonzero(opens_word | opens_text[:-1]), len(data))
    kept = np.ones(len(edges) - 1, bool)
    lengths = np.diff(edges)
    kept[opens_word[edges[:-1]]] = ~removed
    kept_bounds = arrays.prefix_sums(lengths * kept)[np.searchsorted(edges, bounds)]
    return arrays.to_binary_array(data[np.repeat(kept, lengths)], kept_bounds).view(
        pa.string()
    )
