import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from formline.llm.fragment_cache import FragmentCache


class ReversingEncoderSpy:
    """Test spy that records its inputs and returns each string's bytes reversed."""

    def __init__(self):
        self.asked = []

    def __call__(self, strings):
        self.asked += strings.to_pylist()
        return pa.array(
            [string.encode()[::-1] for string in strings.to_pylist()], pa.binary()
        )


@settings(deadline=None)
@given(st.lists(st.lists(st.text("a\x00é", max_size=12))), st.integers(0, 20))
def test_results_match_encoder_regardless_of_cache_state(batches, capacity):
    cache = FragmentCache(capacity, max_bytes=10)
    for strings in batches:
        values = cache.map(pa.array(strings, pa.string()), ReversingEncoderSpy())
        assert values.to_pylist() == [string.encode()[::-1] for string in strings]
        assert len(cache) <= capacity


def test_encodes_only_new_and_oversized_strings():
    cache = FragmentCache(max_bytes=5)
    encoder = ReversingEncoderSpy()
    cache.map(pa.array(["one", "", "too long"]), encoder)
    cache.map(pa.array(["", "two", "too long", "one"]), encoder)
    assert encoder.asked == ["one", "", "too long", "two", "too long"]


def test_returns_correct_values_on_hash_collision():
    cache = FragmentCache()
    colliding_keys = [f"{'a' * 9}{letter}{'a' * 22}" for letter in "xyz"]
    for strings in (colliding_keys[:2], colliding_keys[::-1]):
        assert cache.map(pa.array(strings), ReversingEncoderSpy()).to_pylist() == [
            string.encode()[::-1] for string in strings
        ]
    assert len(cache) == 1
