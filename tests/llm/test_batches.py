import pyarrow as pa

from patronkit.llm import batches


def test_bounded_slices_splits_by_size_and_preserves_all_rows(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_SIZE", 10)
    sizes = pa.array([4, 4, 4, 50, None, 0, 9, 9])
    slices = [chunk.to_pylist() for chunk in batches.bounded_slices(sizes, sizes)]
    assert slices == [[4, 4, 4], [50], [None, 0, 9], [9]]


def test_groups_consecutive_equal_keys_across_batches():
    keys_per_batch = [[1, 1, 2], [], [2], [2, 3]]
    record_batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in keys_per_batch
    ]
    actual = [
        group["key"].to_pylist() for group in batches.runs(record_batches, ["key"])
    ]
    assert actual == [[1, 1], [2, 2, 2], [3]]
