"""Batch many small records into a few compressed payloads to reduce shuffle overhead.

Spark's per-row shuffle overhead is far larger than a record of a few bytes. Each task therefore sorts its
records (a structured NumPy array) by destination bucket and emits one row per bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

from takebook.llm.arrays import compress_bytes, run_start_mask

BUCKET_PAYLOAD_SCHEMA = "bucket bigint, parcel binary"


def serialize_by_bucket(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per non-empty bucket, preserving their order within each bucket."""
    order = np.argsort(buckets, kind="stable")
    bucket_starts = np.flatnonzero(run_start_mask(buckets[order]))
    payloads = [
        _serialize_columnar(records[indices])
        for indices in np.split(order, bucket_starts)[1:]
    ]
    columns = {
        "bucket": buckets[order[bucket_starts]].astype(np.int64),
        "parcel": pa.array(payloads, pa.binary()),
    }
    return pa.record_batch(columns)


def _serialize_columnar(records: np.ndarray) -> bytes:
    """Serialize and compress records in columnar layout, which compresses better than row layout."""
    return compress_bytes(
        b"".join(np.ascontiguousarray(records[name]) for name in records.dtype.names)
    )


def opened(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> Iterator[np.ndarray]:
    """Deserialize each compressed payload into a structured array of records."""
    for batch in batches:
        for payload in batch["parcel"]:
            buffer = zstandard.decompress(payload.as_py())
            records = np.empty(len(buffer) // dtype.itemsize, dtype)
            for name, (field_dtype, offset) in dtype.fields.items():
                records[name] = np.frombuffer(
                    buffer, field_dtype, len(records), offset * len(records)
                )
            yield records
