"""Detect and redact PII, using regex patterns for fixed formats and a conditional random field (CRF) for the rest.

The CRF tags the tokens of each line using word shapes and surrounding words. It learns its PII kinds, such as names,
secrets or phone numbers without a country code, from a small table of labelled texts.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formline.llm.arrays import to_list_array, to_contiguous_array, run_starts
from formline.llm.crf import ChainCrf, CrfSettings
from formline.llm.frames import (
    broadcast_with_code,
    unwrap_rows,
    with_text_metrics,
    wrap_rows,
)
from formline.llm.pii_patterns import (
    PREFILTER_PATTERN,
    PATTERN_KINDS,
    find_pattern_spans,
)
from formline.llm.word_shapes import Tokens, tokenize

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: long, stop: long, by_pattern: boolean>>"
)
_BASE_SPAN_TYPE = "struct<kind: string, start: long, stop: long>"

# Rarer features are treated as unknown, so the CRF learns how to handle out-of-vocabulary words.
_MIN_FEATURE_COUNT = 3

# Shorter values, such as initials, match ordinary words too often to be redacted at every occurrence.
_MIN_REPEATED_CHARS = 3


@dataclass(frozen=True)
class PiiTagger:
    """A fitted CRF, its vocabulary of feature hashes, and the PII kind for each tag, starting at tag 1."""

    field: ChainCrf
    features: pa.Array
    kinds: Sequence[str]

    def find(self, docs: DataFrame) -> DataFrame:
        """Add a `spans` column of detected PII: `kind`, `start` and `stop` in code points, and a `by_pattern` flag.

        Includes every pattern match and every CRF span that is not contained in one. Spans are sorted by kind
        (pattern kinds first), then by start. Null or empty text has no spans. Each row is processed independently
        and in full, using memory proportional to its length, so IDs and duplicate rows have no effect.
        Empty input produces empty output, and no shuffle is needed.
        """
        return self._measured(
            docs, lambda tagger, texts: [tagger.spans(texts)], _SPANS_SCHEMA
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Add `spans` as in `find`, and replace each span in `text` with a placeholder for its kind, e.g. `[EMAIL]`.

        Names and secrets are usually detected from context that their other mentions lack, so all whole-word
        occurrences in the same text are also replaced. Overlapping spans are merged and use the first span's
        placeholder. Null text stays null.
        """

        def redact_batch(tagger: PiiTagger, texts: pa.Array) -> list[pa.Array]:
            spans = tagger.spans(texts)
            has_pii = pc.greater(spans.value_lengths(), 0)
            redacted = map(
                _redact_spans,
                texts.filter(has_pii).to_pylist(),
                spans.filter(has_pii).to_pylist(),
            )
            nulls = pa.nulls(len(texts), pa.string())
            return [
                spans,
                pc.replace_with_mask(nulls, has_pii, pa.array(redacted, pa.string())),
            ]

        redacted_df = self._measured(
            wrap_rows(docs, "text"), redact_batch, f"{_SPANS_SCHEMA}, marked string"
        )
        return unwrap_rows(
            redacted_df, text=F.coalesce("marked", "text"), spans=F.col("spans")
        )

    def evaluate(self, labelled: DataFrame) -> DataFrame:
        """Compute detection metrics per `kind` over all of `labelled`, which has the input schema of `fit_pii_tagger`.

        `precision` and `recall` require an exact match on kind, start and stop. `n_exposed`, the metric that matters
        for privacy, counts labelled spans not contained in a detected span of any kind. Ratios with a zero
        denominator are null. Null texts and incomplete spans are ignored. Spans are deduplicated within a row, but
        duplicate rows are counted separately.
        """

        def is_complete(span: Column) -> Column:
            return (
                F.isnotnull(span.kind)
                & F.isnotnull(span.start)
                & F.isnotnull(span.stop)
            )

        def to_base_spans(spans: Column | str) -> Column:
            return F.transform(
                spans,
                lambda span: F.struct(span.kind, span.start, span.stop).cast(
                    _BASE_SPAN_TYPE
                ),
            )

        def score_span(span: Column) -> Column:
            is_labelled = F.array_contains("wanted", span)
            is_found = F.array_contains("spans", span)
            is_covered = F.exists(
                "spans",
                lambda found: (found.start <= span.start) & (span.stop <= found.stop),
            )
            return F.struct(
                span.kind,
                is_labelled,
                is_found,
                is_labelled & is_found,
                is_labelled & ~is_covered,
            )

        expected = to_base_spans(
            F.filter(F.coalesce("spans", F.array()), is_complete)
        ).alias("wanted")
        predictions = self.find(
            labelled.filter(F.isnotnull("text")).select("text", expected)
        ).withColumn("spans", to_base_spans("spans"))
        count_cols = ["n_labelled", "n_found", "n_exact", "n_exposed"]
        scores = predictions.select(
            F.inline(F.transform(F.array_union("wanted", "spans"), score_span)).alias(
                "kind", *count_cols
            )
        )
        ratios = {
            "precision": F.try_divide("n_exact", "n_found"),
            "recall": F.try_divide("n_exact", "n_labelled"),
        }
        return (
            scores.groupBy("kind")
            .agg(*(F.count_if(name).alias(name) for name in count_cols))
            .withColumns(ratios)
        )

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return the list of PII spans for each text. `texts` must not contain nulls."""
        kinds = list(dict.fromkeys([*PATTERN_KINDS, *self.kinds]))
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN).to_numpy(False)
        )
        matches = (
            (row, kinds.index(kind), start, stop)
            for row, text in zip(
                candidate_rows.tolist(), texts.take(candidate_rows).to_pylist()
            )
            for kind, start, stop in find_pattern_spans(text)
        )
        pattern_spans = np.array(list(matches), np.int64).reshape(-1, 4).T
        crf_spans = self._tagged(texts, kinds)
        all_spans = np.hstack(
            [pattern_spans, crf_spans[:, ~_is_contained(crf_spans, pattern_spans)]]
        )
        order = np.lexsort(all_spans[::-1])
        rows, kind_ids, starts, stops = all_spans[:, order]
        columns = [
            pa.array(kinds).take(kind_ids),
            starts,
            stops,
            order < pattern_spans.shape[1],
        ]
        spans = pa.StructArray.from_arrays(
            columns, ["kind", "start", "stop", "by_pattern"]
        )
        return to_list_array(spans, rows.searchsorted(np.arange(len(texts) + 1)))

    def _tagged(self, texts: pa.Array, kinds: list[str]) -> np.ndarray:
        """Return the text index, kind index, start and stop of each run of tokens on a line with the same PII tag."""
        tokens = tokenize(texts)
        tags = self.field.decode(_encode_features(tokens, self.features), tokens.lines)
        boundaries = np.union1d(np.flatnonzero(run_starts(tags)), tokens.lines)
        is_span = tags[boundaries[:-1]] > 0
        first = boundaries[:-1][is_span]
        last = boundaries[1:][is_span] - 1
        tag_to_kind = np.array([0, *map(kinds.index, self.kinds)])
        return np.stack(
            [
                tokens.owners[first],
                tag_to_kind[tags[first]],
                tokens.starts[first],
                tokens.stops[last],
            ]
        )

    def _measured(
        self,
        docs: DataFrame,
        batch_fn: Callable[["PiiTagger", pa.Array], list],
        schema: str,
    ) -> DataFrame:
        broadcast_tagger = broadcast_with_code(docs.sparkSession, self)
        return with_text_metrics(
            docs, lambda texts: batch_fn(broadcast_tagger.value, texts), schema
        )


def fit_pii_tagger(
    labelled: DataFrame,
    settings: CrfSettings = CrfSettings(),
    max_rows: int = 20_000,
    max_chars: int = 2_000,
) -> PiiTagger:
    """Fit the CRF on `labelled`, which has `text` and `spans` columns. Each span has a `kind`, `start` and `stop`.

    Trains on at most `max_rows` distinct rows of up to `max_chars` characters, sampled by hash. Each token is labelled
    with the kind of the last span containing its start. Null texts and incomplete spans are ignored, and null `spans`
    means the text has no PII. If there are no labelled spans, the tagger detects only pattern matches.
    """
    eligible_rows = (
        labelled.filter(F.length("text") <= max_chars)
        .select("text", "spans")
        .distinct()
    )
    sample = (
        eligible_rows.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    )
    tokens = tokenize(to_contiguous_array(sample["text"]))
    spans = [
        (row, span["kind"], span["start"], span["stop"])
        for row, row_spans in enumerate(sample["spans"].to_pylist())
        for span in filter(None, row_spans or ())
    ]
    spans = [span for span in spans if None not in span]
    kinds = sorted({kind for _, kind, _, _ in spans})
    tags = np.zeros(len(tokens.starts), np.int64)
    token_offsets = _to_global_offsets(tokens.owners, tokens.starts)
    for row, kind, *bounds in spans:
        start_idx, stop_idx = token_offsets.searchsorted(
            _to_global_offsets(row, np.clip(bounds, 0, max_chars))
        )
        tags[start_idx:stop_idx] = kinds.index(kind) + 1

    hashes, counts = np.unique(tokens.features, return_counts=True)
    features = pa.array(hashes[counts >= _MIN_FEATURE_COUNT])
    crf = ChainCrf(
        1 + len(features) + tokens.features.shape[1], len(kinds) + 1, settings
    )
    return PiiTagger(
        crf.fit(_encode_features(tokens, features), tokens.lines, tags), features, kinds
    )


def _encode_features(tokens: Tokens, vocab: pa.Array) -> np.ndarray:
    """Map features to 1-based vocabulary indices, followed by one out-of-vocabulary index per feature column."""
    indices = (
        pc.index_in(np.ascontiguousarray(column), vocab) for column in tokens.features.T
    )
    return 1 + np.column_stack(
        [
            ids.fill_null(len(vocab) + column).to_numpy()
            for column, ids in enumerate(indices)
        ]
    )


def _to_global_offsets(rows: np.ndarray | int, offsets: np.ndarray) -> np.ndarray:
    """Pack row indices and offsets into integers that are comparable across texts."""
    return rows << 32 | offsets


def _is_contained(spans: np.ndarray, outer_spans: np.ndarray) -> np.ndarray:
    outer_starts, outer_stops = _to_global_offsets(outer_spans[0], outer_spans[2:])
    order = np.argsort(outer_starts)
    max_stops = np.append(-1, np.maximum.accumulate(outer_stops[order]))
    starts, stops = _to_global_offsets(spans[0], spans[2:])
    return max_stops[outer_starts[order].searchsorted(starts, "right")] >= stops


def _find_mentions(text: str, spans: list[dict]) -> Iterator[dict]:
    """Yield every whole-word occurrence of the values detected by the CRF, in a single pass over the text."""
    automaton = ahocorasick.Automaton()
    for span in spans:
        if (
            not span["by_pattern"]
            and (length := span["stop"] - span["start"]) >= _MIN_REPEATED_CHARS
        ):
            automaton.add_word(
                text[span["start"] : span["stop"]], (span["kind"], length)
            )
    automaton.make_automaton()
    for last, (kind, length) in automaton.iter(text) if len(automaton) else ():
        start, stop = last + 1 - length, last + 1
        if not (text[start - 1 : start].isalnum() or text[stop : stop + 1].isalnum()):
            yield {"kind": kind, "start": start, "stop": stop}


def _redact_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(
        [*spans, *_find_mentions(text, spans)], key=lambda span: span["start"]
    ):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["stop"])
    return "".join([*parts, text[cursor:]])
