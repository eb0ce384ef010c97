"""Shuffle records that are too small and numerous to store as individual Spark rows.

Within a batch, records for the same bucket (``box``) are serialized into one compressed block
(``parcel``). With very many buckets each block would hold a single record, so the shuffle then runs
in two stages through relay buckets, limiting each stage's fan-out to the square root of the bucket count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from loadcast.llm.arrays import run_bounds
from loadcast.llm.tasks import Columns, map_groups

SHUFFLE_BLOCK_SCHEMA = "box long, parcel binary"
MAX_DIRECT_BUCKETS = 4096

# Runs on a relay bucket and returns each record's target within the bucket group. May modify the records in place.
PartitionFn = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class RecordShuffler:
    """Shuffles records with the given NumPy ``fields`` into ``n_boxes`` buckets."""

    fields: tuple[tuple, ...]
    n_boxes: int
    max_direct_boxes: int = MAX_DIRECT_BUCKETS

    def send(self, partition_keys: np.ndarray, columns: Columns) -> Columns:
        """Serialize records into ``SHUFFLE_BLOCK_SCHEMA`` rows, routed by partition key modulo the bucket count."""
        records = np.empty(len(partition_keys), self._layout)
        for name, *_ in self.fields:
            records[name] = columns[name]
        bucket_groups, records["onward"] = np.divmod(
            (partition_keys % self.n_boxes).astype(np.int64), self._relays
        )
        relay_offset = xxh3_64_intdigest(records[:1].tobytes()) % self._relays
        return _serialize_by_bucket(
            records, bucket_groups * self._relays + relay_offset
        )

    def deliver(
        self, blocks: DataFrame, partition_fn: PartitionFn = itemgetter("onward")
    ) -> DataFrame:
        """Return blocks with ``box`` set to their final bucket, running the relay stage if needed."""

        def forward(relay_blocks: pa.Table) -> Iterator[Columns]:
            records = self.open(relay_blocks)
            relay_bucket = relay_blocks["box"][0].as_py()
            target_offsets = (partition_fn(records) % self._relays).astype(np.int64)
            yield _serialize_by_bucket(
                records, relay_bucket - relay_bucket % self._relays + target_offsets
            )

        return (
            blocks
            if self._relays == 1
            else map_groups(blocks, "box", forward, SHUFFLE_BLOCK_SCHEMA)
        )

    def open(self, blocks: pa.Table) -> np.ndarray:
        """Deserialize blocks in a deterministic order, so a retried task picks the same relay buckets."""
        payloads = map(
            zstandard.ZstdDecompressor().decompress,
            sorted(blocks["parcel"].to_pylist()),
        )
        return np.frombuffer(bytearray().join(payloads), self._layout)

    @property
    def _layout(self) -> np.dtype:
        return np.dtype([*self.fields, ("onward", np.min_scalar_type(self._relays))])

    @property
    def _relays(self) -> int:
        """The number of buckets per group. Each bucket also acts as a relay for its group."""
        return 1 if self.n_boxes <= self.max_direct_boxes else math.isqrt(self.n_boxes)


def _serialize_by_bucket(records: np.ndarray, buckets: np.ndarray) -> Columns:
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(buckets[order])
    compress = zstandard.ZstdCompressor(level=1).compress
    blocks = [
        compress(records.take(order[start:end]).view(np.uint8))
        for start, end in pairwise(bounds.tolist())
    ]
    return {"box": buckets[order[bounds[:-1]]], "parcel": blocks}
