"""What walking JSON costs a worker in memory. The documents and broken texts are made up for the tests."""

import gc
import json
import tracemalloc
from collections import deque

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import sort_array
from pyspark.sql.pandas.functions import ArrowUDFType

from nestlake.functions.json_walk import json_leaves, json_paths
from tests.helpers import row_multiset, make_df

WALKS = [json_leaves, json_paths]
MEGABYTE = 1 << 20


@pytest.fixture
def memory_of(spark, monkeypatch):
    """Provide a function that runs a UDF on batches in-process, like a worker, and returns (retained, peak) bytes."""
    arrow_udf, created_udfs = F.arrow_udf, []

    def arrow_udf_spy(*args):
        created_udfs.append(arrow_udf(*args))
        return created_udfs[-1]

    def measure(walk, batches):
        walk("text")
        udf = created_udfs.pop()

        def run_udf(inputs):
            deque(
                (
                    udf.func(iter(inputs))
                    if udf.evalType == ArrowUDFType.SCALAR_ITER
                    else map(udf.func, inputs)
                ),
                maxlen=0,
            )

        # Warm up first so that one-time module imports are not counted as retained memory.
        run_udf([documents(1)])
        gc.disable()
        tracemalloc.start()
        try:
            run_udf(batches)
            return tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
            gc.enable()

    monkeypatch.setattr(F, "arrow_udf", arrow_udf_spy)
    return measure


def documents(count):
    """Build an Arrow batch of JSON objects of about 1 KB each, with no keys in common."""
    return pa.array(
        [
            json.dumps({f"{row:05}-{key}": "v" * 90 for key in range(10)})
            for row in range(count)
        ]
    )


@pytest.mark.parametrize("walk", WALKS)
def test_batch_memory_is_freed_without_garbage_collection(memory_of, walk):
    retained_bytes, _ = memory_of(walk, [documents(500)] * 10)
    assert retained_bytes < MEGABYTE


@pytest.mark.parametrize("walk", WALKS)
def test_peak_memory_does_not_scale_with_batch_size(memory_of, walk):
    (_, small_peak), (_, large_peak) = memory_of(walk, [documents(1000)]), memory_of(
        walk, [documents(8000)]
    )
    assert large_peak < 1.5 * small_peak


def test_results_stay_aligned_with_rows_in_large_uneven_batch(spark):
    lengths = dict(
        enumerate([3 * MEGABYTE, 0, *range(40_000, 40_060), 2 * MEGABYTE, 1])
    )
    rows = [
        (3 * n + i, text)
        for n, length in lengths.items()
        for i, text in enumerate(
            [json.dumps({f"k{n}": ["v" * length, n]}), None, '{"broken": ']
        )
    ]
    lines_df = make_df(spark, "line_id bigint, line_text string", rows).coalesce(1)

    result_df = lines_df.select(
        "line_id", json_leaves("line_text"), sort_array(json_paths("line_text"))
    )

    def build_expected_row(line_id):
        if line_id % 3:
            return line_id, None, None
        n = line_id // 3
        key = f"$.k{n}"
        leaves = [(f"{key}[0]", True, "v" * lengths[n]), (f"{key}[1]", False, str(n))]
        paths = [
            ("$", "struct", 1),
            (key, "array", 1),
            (f"{key}[]", "long", 1),
            (f"{key}[]", "string", 1),
        ]
        return line_id, leaves, paths

    assert row_multiset(result_df) == row_multiset(
        [build_expected_row(line_id) for line_id, _ in rows]
    )
