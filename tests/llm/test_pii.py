"""All addresses, numbers, names and keys in these tests are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm.crf import ChainCrf, CrfSettings, forward_backward, viterbi
from formline.llm.pii import fit_pii_tagger
from formline.llm.pii_examples import (
    LABELLED_LINES_SCHEMA,
    generate_labelled_lines,
    build_synthetic_labels,
)
from formline.llm.pii_patterns import find_pattern_spans
from formline.llm.queries import personal_data
from formline.llm.word_shapes import tokenize
from formline.sources.tables import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    write_corpus,
)

CARD = "4111 1111 1111 1111"
KEY = "3f9a1c7e5b2d48f6a0c9e1b7d3f5a2c48e6b0d91"
FRAGMENTS = [
    *"a@.-+ (é🙂%0",
    "255",
    "256",
    "0001",
    "x.y",
    "1.2.3.4",
    "+44 20",
    "7946",
    CARD,
]


def reference_spans(text):
    def digits(value):
        return [int(digit) for digit in re.sub("[^0-9]", "", value)]

    def is_card(value):
        terms = [
            digit if n % 2 == 0 else 2 * digit - 9 * (digit > 4)
            for n, digit in enumerate(digits(value)[::-1])
        ]
        return 13 <= len(terms) <= 19 and sum(terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (regex, is_valid) in rules.items()
        for m in re.finditer(regex, text)
        if is_valid(m[0])
    ]


def all_paths(scores, transitions):
    """Map every possible tag sequence for one chain to its score."""
    return {
        path: scores[range(len(path)), path].sum()
        + sum(transitions[step] for step in pairwise([0, *path, 0]))
        for path in product(range(len(transitions)), repeat=len(scores))
    }


def random_crf_case(seed, outside_bias=0.0):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(6, 3, CrfSettings(reach=1))
    crf.weights, crf.transitions = rng.normal(size=crf.weights.shape), rng.normal(
        size=(3, 3)
    )
    crf.weights[1, 1:3, 0] += outside_bias
    return crf, rng.integers(1, 6, (14, 2)), np.array([0, 6, 7, 9, 14])


def reference_scores(crf, chain):
    padded = [[0, 0], *chain, [0, 0]]
    terms = (
        [crf.weights[n, f] for n in range(3) for f in padded[pos + n]]
        for pos in range(len(chain))
    )
    return np.array([sum(token_terms) for token_terms in terms])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(build_synthetic_labels(spark))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_pattern_search_avoids_catastrophic_backtracking():
    texts = [
        "a" * 10**6,
        "7" * 10**6,
        "a@" * 10**5,
        "+1 " * 10**5,
        "0" * 10**6 + ".1.2.3",
    ]
    assert [find_pattern_spans(text) for text in texts] == [
        [],
        [],
        [],
        [],
        [("ip", 0, 10**6 + 6)],
    ]


@pytest.mark.parametrize("outside_lead", [0, 6, 30])
def test_decoding_finds_best_path_with_and_without_pruning(outside_lead):
    for seed in range(25):
        crf, tokens, bounds = random_crf_case(seed, outside_lead)
        scores = [
            reference_scores(crf, tokens[start:stop])
            for start, stop in pairwise(bounds)
        ]
        paths = [all_paths(chain_scores, crf.transitions) for chain_scores in scores]
        best_tags = [
            tag
            for path_scores in paths
            for tag in max(path_scores, key=path_scores.get)
        ]
        assert crf.decode(tokens, bounds).tolist() == best_tags
        assert viterbi(np.vstack(scores), crf.transitions, bounds).tolist() == best_tags


def test_log_partition_matches_brute_force_and_gradients_match_finite_differences():
    crf, tokens, bounds = random_crf_case(0)
    scores = [
        reference_scores(crf, tokens[start:stop]) for start, stop in pairwise(bounds)
    ]
    log_z = sum(
        np.logaddexp.reduce(list(all_paths(chain_scores, crf.transitions).values()))
        for chain_scores in scores
    )
    assert forward_backward(np.vstack(scores), crf.transitions, bounds)[
        0
    ] == pytest.approx(log_z)

    rng = np.random.default_rng(1)
    tags = rng.integers(3, size=len(tokens))
    loss, *gradients = crf.gradients(tokens, bounds, tags)
    for params, gradient in zip([crf.weights, crf.transitions], gradients):
        delta = 1e-7 * rng.normal(size=params.shape)
        params += delta
        assert crf.gradients(tokens, bounds, tags)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )
        params -= delta


def test_tokenize_preserves_compound_words_and_line_boundaries():
    texts = ["🙂 «J.Doe@a.example»,\n\nab-12.", "", "cd-34 x"]
    tokens = tokenize(pa.array(texts))
    words = [
        texts[row][start:stop]
        for row, start, stop in zip(tokens.owners, tokens.starts, tokens.stops)
    ]
    assert words == ["🙂", "«", "J.Doe@a.example", "»", ",", "ab-12", ".", "cd-34", "x"]
    assert tokens.lines.tolist() == [0, 5, 7, 9]
    assert (tokens.features[5] == tokens.features[7]).tolist() == [False, True, True]


def test_tagger_has_high_precision_and_recall_on_held_out_lines(tagger):
    def to_span_set(spans):
        return {
            (row, span["kind"], span["start"], span["stop"])
            for row, row_spans in enumerate(spans)
            for span in row_spans
        }

    texts, spans = zip(*generate_labelled_lines(1_000, seed=1))
    gold = to_span_set(spans)
    predicted = to_span_set(tagger.spans(pa.array(texts)).to_pylist())
    assert len(gold & predicted) > 0.93 * max(len(gold), len(predicted))


def test_crf_redacts_pii_missed_by_patterns_and_preserves_clean_text(cluttered, tagger):
    long_text = prose(1, 150_000).replace("\n", " ")
    cases = {
        f'🙂 use api_key = "{KEY}" here': '🙂 use api_key = "[SECRET]" here',
        f"fixed in commit {KEY} on 2021-03-04": f"fixed in commit {KEY} on 2021-03-04",
        "ask Mrs. Quillon Varth or call (555) 010-4477 today": "ask Mrs. [NAME] or call [PHONE] today",
        f"from müller@post.example at 10.0.0.7, {CARD}": "from [EMAIL] at [IP], [CARD]",
        f"{long_text} SSN 078-05-1120": f"{long_text} SSN [IDENTIFIER]",
        **{
            text: text
            for text in [*EDGE_CASE_TEXTS, *map(prose, range(50)), "Big Title " * 40]
        },
    }
    redacted = tagger.redact(
        cluttered([(None, text) for text in cases] * 2, "spans", "marked")
    )
    assert redacted.columns == [
        "doc_id",
        "text",
        *COLLIDING_COLUMN_NAMES,
        "spans",
        "marked",
    ]
    assert_same_rows(redacted.select("text"), [(text,) for text in cases.values()] * 2)
    assert tagger.redact(cluttered([])).isEmpty()


def test_value_detected_from_context_is_redacted_throughout_its_document(spark, tagger):
    cases = {
        "Quillon Varth left.\nask Mrs. Quillon Varth today": "[NAME] left.\nask Mrs. [NAME] today",
        f'🙂 api_key = "{KEY}"\ncommit {KEY} and x{KEY}': f'🙂 api_key = "[SECRET]"\ncommit [SECRET] and x{KEY}',
        "Quillon Varth left.": "Quillon Varth left.",
    }
    redacted = tagger.redact(documents(spark, enumerate(cases)))
    assert_same_rows(redacted.select("doc_id", "text"), list(enumerate(cases.values())))
    assert_same_rows(redacted.selectExpr("size(spans)"), [(1,), (1,), (0,)])


def test_evaluate_matches_reference_span_metrics(spark, tagger):
    def to_span_set(spans):
        return {
            (span["kind"], span["start"], span["stop"])
            for span in spans or ()
            if span and span["kind"]
        }

    badge = {"kind": "badge", "start": 0, "stop": 3}
    rows = (
        generate_labelled_lines(300, seed=2)
        + [("a@b.example", None), ("", []), ("the", [badge, badge, None])] * 2
    )
    rows += [("a@b.example", [badge, badge | {"kind": None}])]
    totals = defaultdict(lambda: np.zeros(4, int))
    for (_, spans), predicted_spans in zip(
        rows, tagger.spans(pa.array([text for text, _ in rows])).to_pylist()
    ):
        gold, predicted = to_span_set(spans), to_span_set(predicted_spans)
        for span in gold | predicted:
            is_exposed = span in gold and not any(
                start <= span[1] and span[2] <= stop for _, start, stop in predicted
            )
            totals[span[0]] += [
                span in gold,
                span in predicted,
                span in gold & predicted,
                is_exposed,
            ]
    expected = [
        (
            kind,
            n_gold,
            n_pred,
            n_exact,
            n_exposed,
            n_exact / n_pred if n_pred else None,
            n_exact / n_gold,
        )
        for kind, (n_gold, n_pred, n_exact, n_exposed) in (
            (kind, counts.tolist()) for kind, counts in totals.items()
        )
    ]
    assert ("badge", 3, 0, 0, 2, None, 0.0) in expected
    labelled = create_local_df(
        spark, [*rows, (None, [badge])], LABELLED_LINES_SCHEMA
    ).selectExpr("*", "1 AS wanted", "1 AS kind")
    assert_same_rows(tagger.evaluate(labelled), expected)
    assert tagger.evaluate(labelled.limit(0)).isEmpty()


def test_tagger_learns_custom_entity_kinds_and_tolerates_malformed_labels(spark):
    rng = random.Random(0)
    badge = [{"kind": "badge", "start": 6, "stop": 11}]
    rows = [(f"badge B-{rng.randint(100, 999)} seen", badge) for _ in range(30)]
    rows += [(f"shelf B-{rng.randint(100, 999)} seen", None) for _ in range(30)]
    rows += [
        (None, badge),
        ("", badge),
        ("x", [None, {"kind": None, "start": 0, "stop": 1}]),
        ("y " * 5_000, badge),
    ]
    docs = documents(
        spark, enumerate(["badge B-007 seen", "shelf B-007 seen", "a@b.example"])
    )
    labelled = create_local_df(spark, rows, LABELLED_LINES_SCHEMA)
    trained, untrained = (
        fit_pii_tagger(df).redact(docs).select("text")
        for df in (labelled, labelled.limit(0))
    )
    assert_same_rows(
        trained, [("badge [BADGE] seen",), ("shelf B-007 seen",), ("[EMAIL]",)]
    )
    assert_same_rows(
        untrained, [("badge B-007 seen",), ("shelf B-007 seen",), ("[EMAIL]",)]
    )


def test_report_counts_and_hashes_pattern_matches_and_lists_all_spans(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=40)) for _ in range(60)),
        f"token = '{KEY}'",
    ]
    report = (
        personal_data(spark, write_corpus(tmp_path, documents=list(enumerate(texts))))
        .sort("doc_id")
        .collect()
    )
    for row, text in zip(report, texts, strict=True):
        spans = reference_spans(text or "")
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
    assert report[-1].spans == "secret:9:49"
