import pyarrow as pa
import pyarrow.compute as pc

from lauter.llm.arrays import MemoizedWordFunction


def test_cached_words_are_not_recomputed():
    computed_words = []

    def upper(words):
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    memoized_upper = MemoizedWordFunction(upper, pa.string(), batch_size=2)
    assert memoized_upper(pa.array(["a", "b", "c"])).to_pylist() == ["A", "B", "C"]
    assert memoized_upper(pa.array(["d", "c", "a"])).to_pylist() == ["D", "C", "A"]
    assert computed_words == ["a", "b", "c", "d"]


def test_cache_memory_is_bounded_for_texts_without_spaces():
    memoized_upper = MemoizedWordFunction(pc.ascii_upper, pa.string(), batch_size=2)
    baseline_bytes = pa.total_allocated_bytes()
    for i in range(64):
        text = f"{i}{'x' * (1 << 20)}"
        assert memoized_upper(pa.array([text, "and"])).to_pylist() == [
            text.upper(),
            "AND",
        ]
        assert pa.total_allocated_bytes() - baseline_bytes < 48 << 20
