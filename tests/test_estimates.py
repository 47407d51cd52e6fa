"""Tests that approximate aggregations stay within their error bounds of the exact results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from takebook import layout
from takebook.definitions import build_relation_sql
from takebook.plans.archive.trends import approx_distinct_sources
from takebook.plans.generation.capacity import LATENCY_QUANTILES, approx_task_latency
from takebook.plans.media.library import approx_top_sources
from tests.compare import run_sql
from tests.rows import make_call, make_entry, poll, request, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write data whose cardinality exceeds sketch capacity, with images at the heavy-hitter frequency thresholds."""
    rng, num_rows = random.Random(1), 60_000
    images = ["/hot"] * 20_000 + ["/in-demand"] * 120 + ["/not-in-demand"] * 59
    images += [f"/{i}" for i in range(num_rows - len(images))]
    rng.shuffle(images)
    timestamps = ["2025-01-01T00:00:00.000Z", "2025-02-01T00:00:00.000Z"]
    records = (
        {
            "createdAt": rng.choice(timestamps),
            "sourceVideo": f"v{rng.randrange(num_rows)}",
            "sourceImage": image,
        }
        for image in images
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        parts=3,
        run_requests=[request(i, image_arg=image) for i, image in enumerate(images)],
        run_files=[
            make_entry("latest", layout.PREFLIGHT, record) for record in records
        ],
        service_calls=[
            make_call(1, "create_task", task_id=str(i)) for i in range(num_rows)
        ],
        task_polls=[
            poll(str(i), "SUCCEEDED", rng.expovariate(0.2)) for i in range(num_rows)
        ],
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_source_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_sql(
        build_relation_sql("exact_distinct_sources"), data_dir
    ).to_pylist()
    exact = {month: counts for month, *counts in map(dict.values, exact_rows)}
    estimated = {
        month: counts
        for month, *counts in approx_distinct_sources(spark, data_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for month, (version_count, *source_counts) in exact.items():
        assert estimated[month] == [
            version_count,
            *(pytest.approx(count, rel=0.05) for count in source_counts),
        ]


def test_latency_quantile_rank_error_is_within_half_a_percent(
    sprawling_spark, data_dir
):
    latencies = defaultdict(list)
    for task in run_sql(build_relation_sql("task_deadlines"), data_dir).to_pylist():
        for hour in (
            (-1, task["created_at"].hour) if task["final_status"] == "SUCCEEDED" else ()
        ):
            latencies[hour].append(max(task["elapsed_seconds"], 0))
    estimated = {
        row.created_hour: row
        for row in approx_task_latency(sprawling_spark, data_dir).collect()
    }
    assert estimated.keys() == latencies.keys()
    for hour, row in estimated.items():
        sorted_latencies = sorted(latencies[hour])
        count = len(latencies[hour])
        assert (row.task_count, row.max_seconds) == (count, sorted_latencies[-1])
        for name, quantile in LATENCY_QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * count) - 1
            max_rank = math.ceil((quantile + 0.005) * count)
            assert (
                sorted_latencies[max(min_rank, 0)]
                <= row[name]
                <= sorted_latencies[min(max_rank, count - 1)]
            )


def test_top_sources_include_all_heavy_hitters_and_exclude_rare_sources(
    spark, data_dir
):
    paths = run_sql(build_relation_sql("request_paths"), data_dir)
    estimated = approx_top_sources(spark, data_dir).collect()
    for kind in ("video", "image"):
        exact = Counter(paths[f"{kind}_path"].drop_null().to_pylist())
        top_sources, total = {
            row.file_path: row for row in estimated if row.media_kind == kind
        }, exact.total()
        assert {
            path for path, count in exact.items() if count >= 0.002 * total
        } <= top_sources.keys()
        for path, row in top_sources.items():
            assert row.kind_requests == total
            assert (
                abs(row.request_estimate - exact[path]) <= 0.001 * total <= exact[path]
            )
