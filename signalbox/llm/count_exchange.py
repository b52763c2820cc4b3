"""Aggregate local key counts into corpus-wide totals and return them to each requester.

This is equivalent to a sum by key joined back to its input. There are about as many keys as words
in the corpus, so they are shuffled as sorted, compressed arrays instead of rows. Each count list is
split by key range into requests (``parcels``), each range is summed in one task, and the responses
(``answers``) hold the totals in request order, without the keys. Keys are unique within a list, so
frequent keys do not cause skew.

With more ranges than ``fan_out``, requests would become too small. They are then routed through
intermediate relays, which merge the requests for a wider range and fetch its totals recursively.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.session import materialize

COUNTS_SCHEMA = "asker long, counted binary"
_REQUEST_SCHEMA = "asker long, part long, counted binary"
_RESPONSE_SCHEMA = "asker long, part long, totals binary"
FAN_OUT = 1024


def compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress a matrix of unsigned integers, grouping bytes of equal significance into planes."""
    matrix = np.ascontiguousarray(matrix, "<u8")
    bits_in_use = np.bitwise_or.reduce(matrix, axis=1)
    planes = _byte_planes(matrix)[_byte_planes(bits_in_use[:, None])[..., 0] != 0]
    header = np.array(matrix.shape, "<u8").tobytes() + bits_in_use.tobytes()
    return header + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def decompress_matrix(compressed: bytes) -> np.ndarray:
    """Restore a matrix compressed by `compress_matrix`."""
    height, width = np.frombuffer(compressed, "<u8", 2).tolist()
    plane_mask = (
        np.frombuffer(compressed, np.uint8, 8 * height, 16).reshape(height, 8) != 0
    )
    planes = pa.decompress(
        compressed[16 + 8 * height :], plane_mask.sum() * width, "zstd", asbytes=True
    )
    matrix = np.zeros((height, width), "<u8")
    _byte_planes(matrix)[plane_mask] = np.frombuffer(planes, np.uint8).reshape(
        -1, width
    )
    return matrix


def _byte_planes(matrix: np.ndarray) -> np.ndarray:
    """Return a byte view of ``matrix`` indexed by (row, byte significance, column)."""
    return matrix.view(np.uint8).reshape(*matrix.shape, 8).swapaxes(1, 2)


def aggregate_global_counts(
    counts_df: DataFrame, shards: int, fan_out: int = FAN_OUT
) -> DataFrame:
    """Compute global totals for each `COUNTS_SCHEMA` row, summing in ``shards`` tasks.

    ``counted`` is a compressed matrix with distinct, uniformly distributed keys in ascending order
    in its first row and one count metric in each remaining row. ``counts_df`` must be deterministic
    across task retries. Read the result with `decode_totals`.
    """
    return _exchange_counts(counts_df, 1, shards, fan_out)


def decode_totals(answers: pa.Table) -> np.ndarray:
    """Decode the totals for one requester's keys, in the same layout as its input counts."""
    return np.hstack(
        [
            decompress_matrix(part)
            for part in answers.sort_by("part")["totals"].to_pylist()
        ]
    )


def _exchange_counts(
    counts_df: DataFrame, ranges: int, shards: int, fan_out: int
) -> DataFrame:
    ranges *= min(fan_out, math.ceil(shards / ranges))
    relays_per_range = math.ceil(shards / ranges)
    relay_id = F.col("part") * relays_per_range + F.pmod(
        F.xxhash64("asker"), F.lit(relays_per_range)
    )
    parcels = counts_df.mapInArrow(
        partial(_split_by_key_range, ranges), _REQUEST_SCHEMA
    ).withColumn("relay", relay_id)
    if relays_per_range == 1:
        return parcels.groupBy("relay").applyInArrow(_sum_and_respond, _RESPONSE_SCHEMA)
    parcels = materialize(parcels)
    merged_df = parcels.groupBy("relay").applyInArrow(
        _merge_relay_requests, COUNTS_SCHEMA
    )
    answers = materialize(_exchange_counts(merged_df, ranges, shards, fan_out))
    cogrouped = parcels.groupBy("relay").cogroup(answers.groupBy("asker"))
    return cogrouped.applyInArrow(_forward_responses, _RESPONSE_SCHEMA)


def _split_by_key_range(
    ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for requester_id, compressed in zip(batch["asker"], batch["counted"]):
            key_counts = decompress_matrix(compressed.as_py())
            range_ids, starts = np.unique(
                (key_counts[0] >> 32) * ranges >> 32, return_index=True
            )
            yield pa.record_batch(
                {
                    "asker": pa.repeat(requester_id, len(range_ids)),
                    "part": range_ids.astype(np.int64),
                    "counted": [
                        compress_matrix(chunk)
                        for chunk in np.hsplit(key_counts, starts[1:])
                    ],
                }
            )


def _merge_counts(parcels: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sum the requests by key. Return the merged matrix and each request's key indices in it."""
    matrices = [
        decompress_matrix(compressed.as_py()) for compressed in parcels["counted"]
    ]
    end_offsets = np.cumsum([matrix.shape[1] for matrix in matrices])
    keys, key_indices = np.unique(
        np.concatenate([matrix[0] for matrix in matrices]), return_inverse=True
    )
    merged = np.zeros((len(matrices[0]), len(keys)), np.uint64)
    merged[0] = keys
    key_indices = np.split(key_indices, end_offsets[:-1])
    for indices, matrix in zip(key_indices, matrices):
        merged[1:, indices] += matrix[1:]
    return merged, key_indices


def _build_responses(
    parcels: pa.Table, key_indices: list[np.ndarray], totals: np.ndarray
) -> pa.Table:
    compressed = pa.array(
        [compress_matrix(totals[:, indices]) for indices in key_indices]
    )
    return parcels.select(["asker", "part"]).append_column("totals", compressed)


def _sum_and_respond(parcels: pa.Table) -> pa.Table:
    merged, key_indices = _merge_counts(parcels)
    return _build_responses(parcels, key_indices, merged[1:])


def _merge_relay_requests(parcels: pa.Table) -> pa.Table:
    return pa.table(
        {
            "asker": parcels["relay"][:1],
            "counted": [compress_matrix(_merge_counts(parcels)[0])],
        }
    )


def _forward_responses(parcels: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(parcels, _merge_counts(parcels)[1], decode_totals(answers))
