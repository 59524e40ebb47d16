"""Count tables keyed by 64-bit hash, aggregated by Spark and stored as sorted arrays that workers memory-map.

A key's leading bits select its shard, which is a single file. The next bits select a bucket of about a dozen
keys in the shard's bucket directory, so only the remaining bits need to be stored. Count rows are highly
repetitive, so they are dictionary-encoded: each key stores an index into the shard's ``palette`` of distinct
rows. This takes about six bytes per key.
"""

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Row, SparkSession

from lotlake.llm.staging import releasing_shuffles
from lotlake.llm.word_arrays import extend_hashes, list_array
from lotlake.llm.workers import is_mounted, resolve_filesystem, writing

BLOCK_SCHEMA = "shard bigint, n_keys bigint, packed binary"

_KEYS_PER_BUCKET = 16
_MAX_MAPPED_SHARDS = 30_000


@dataclass(frozen=True)
class HashArrays:
    """Location and layout of a sharded count table.

    Attributes:
        shard_bits: The table has ``2 ** shard_bits`` shards, at least two.
        width: The number of counts per key.
        whole_keys: Whether to store all bits of a key. If false, only the 32 bits after the bucket bits are stored,
            and one lookup in 250 million collides and returns another key's counts, regardless of table size.
    """

    folder: str
    shard_bits: int
    width: int
    whole_keys: bool

    @property
    def n_shards(self) -> int:
        return 1 << self.shard_bits

    def under(self, parent: str) -> "HashArrays":
        """Return a reference to this table after its folder has been moved or copied into ``parent``."""
        return replace(self, folder=f"{parent}/{posixpath.basename(self.folder)}")

    def blocks(self, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Pack sorted, distinct ``keys`` and their ``width`` rows of ``counts`` into one compressed row per shard."""
        shards, sizes, packed = [], [], []
        for shard, key_slice in self._runs(keys):
            shards.append(shard)
            sizes.append(key_slice.stop - key_slice.start)
            packed.append(_pack(keys[key_slice], counts[:, key_slice]))
        columns = [
            pa.array(shards, pa.int64()),
            pa.array(sizes, pa.int64()),
            pa.array(packed, pa.binary()),
        ]
        return pa.record_batch(columns, ["shard", "n_keys", "packed"])

    def build(self, blocks: DataFrame, *agg_exprs: Column) -> Row:
        """Sum the counts per key across all :meth:`blocks`, round the totals, and write the shards.

        Args:
            agg_exprs: Aggregate expressions over the shards' distinct ``counts`` arrays and their ``n_keys``.
        """

        def write(shard_blocks: pa.Table) -> pa.Table:
            return self._write_shard(shard_blocks)

        spark = blocks.sparkSession
        # Seed every shard with a zero-count key so that each gets a file and a missing file is always an error.
        seeds = spark.createDataFrame(
            pa.table(
                self.blocks(self._first_keys(), np.zeros((self.width, self.n_shards)))
            )
        )
        with releasing_shuffles(spark):
            histograms = (
                blocks.union(seeds)
                .groupBy("shard")
                .applyInArrow(write, "counts array<bigint>, n_keys bigint")
            )
            return histograms.agg(*agg_exprs).collect()[0]

    def distribute(self, spark: SparkSession) -> None:
        """Have Spark fetch remotely stored shards to the workers, since memory mapping needs local file access."""
        if not is_mounted(self.folder):
            spark.sparkContext.addFile(self.folder, recursive=True)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Return a ``(width, len(keys))`` array of counts for sorted ``keys``, with zeros for missing keys."""
        counts = np.zeros((self.width, len(keys)))
        folder = (
            resolve_filesystem(self.folder)[1]
            if is_mounted(self.folder)
            else SparkFiles.get(posixpath.basename(self.folder))
        )
        for shard, key_slice in self._runs(keys):
            counts[:, key_slice] = (
                _memory_map_shard(f"{folder}/{shard}.arrow")
                .look_up(keys[key_slice] << np.uint64(self.shard_bits))
                .T
            )
        return counts

    def _first_keys(self) -> np.ndarray:
        return np.arange(self.n_shards, dtype=np.uint64) << np.uint64(
            64 - self.shard_bits
        )

    def _runs(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        bounds = np.append(np.searchsorted(keys, self._first_keys()), len(keys))
        for shard in np.flatnonzero(np.diff(bounds)).tolist():
            yield shard, slice(*bounds[shard : shard + 2].tolist())

    def _write_shard(self, blocks: pa.Table) -> pa.Table:
        def unpack_blocks() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for n_keys, packed in zip(blocks["n_keys"].to_pylist(), blocks["packed"]):
                yield _unpack(packed.as_buffer(), n_keys, self.width)

        # Decompress the blocks twice, because caching them would take several times the memory.
        keys, key_indices = np.unique(
            np.concatenate([keys for keys, _ in unpack_blocks()]), return_inverse=True
        )
        sums = np.zeros((len(keys), self.width))
        offset = 0
        for block_keys, block_counts in unpack_blocks():
            sums[key_indices[offset : offset + len(block_keys)]] += block_counts.T
            offset += len(block_keys)

        shard = _Shard.of(
            keys << np.uint64(self.shard_bits), np.rint(sums, out=sums), self.whole_keys
        )
        shard.write(f"{self.folder}/{blocks['shard'][0]}.arrow")
        counts = list_array(
            shard.palette.ravel().astype(np.int64), [self.width] * len(shard.palette)
        )
        return pa.table(
            {
                "counts": counts,
                "n_keys": np.bincount(shard.codes, minlength=len(shard.palette)),
            }
        )


class _Shard(NamedTuple):
    """The sorted ``remainders`` of bucket ``b`` start at offset ``directory[b]``. Row 0 of ``palette`` is all zeros."""

    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    palette: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray, whole_keys: bool) -> "_Shard":
        n_buckets = 1 << max((len(keys) // _KEYS_PER_BUCKET).bit_length(), 1)
        buckets, remainders = _split_keys(
            keys, n_buckets, np.dtype(np.uint64 if whole_keys else np.uint32)
        )
        bucket_offsets = np.searchsorted(buckets, np.arange(n_buckets + 1)).astype(
            np.int32
        )
        row_hashes = np.ones(len(keys), np.uint64)
        for column in counts.T:
            row_hashes = extend_hashes(row_hashes, column.astype(np.uint64))
        unique_hashes = np.sort(np.unique_values(row_hashes))
        codes = np.searchsorted(unique_hashes, row_hashes) + 1
        dictionary = np.zeros((len(unique_hashes) + 1, counts.shape[1]))
        dictionary[codes] = counts
        return cls(
            bucket_offsets,
            remainders,
            codes.astype(np.min_scalar_type(len(unique_hashes))),
            dictionary,
        )

    def write(self, path: str) -> None:
        batch = pa.record_batch(
            [list_array(array.ravel(), [array.size]) for array in self], self._fields
        )
        batch = batch.append_column("width", [self.palette.shape[1]])
        with writing(path) as stream, pa.ipc.new_file(stream, batch.schema) as writer:
            writer.write_batch(batch)

    def look_up(self, keys: np.ndarray) -> np.ndarray:
        """Look up counts using a vectorized binary search within each key's bucket."""
        buckets, targets = _split_keys(
            keys, len(self.directory) - 1, self.remainders.dtype
        )
        indices = self.directory[buckets].astype(np.intp)
        ends = self.directory[buckets + 1]
        for bit in reversed(range(int((ends - indices).max()).bit_length())):
            probes = indices + (1 << bit)
            indices += (
                (probes < ends) & (self.remainders.take(probes, mode="clip") <= targets)
            ) * (1 << bit)
        found = (indices < ends) & (
            self.remainders.take(indices, mode="clip") == targets
        )
        return self.palette.take(self.codes.take(indices, mode="clip") * found, axis=0)


@lru_cache(_MAX_MAPPED_SHARDS)
def _memory_map_shard(path: str) -> _Shard:
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    shard = _Shard(*(batch[name].values.to_numpy() for name in _Shard._fields))
    return shard._replace(palette=shard.palette.reshape(-1, batch["width"][0].as_py()))


def _split_keys(
    keys: np.ndarray, n_buckets: int, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    bucket_bits = n_buckets.bit_length() - 1
    remainders = (keys << np.uint64(bucket_bits)) >> np.uint64(64 - 8 * dtype.itemsize)
    return (keys >> np.uint64(64 - bucket_bits)).astype(np.intp), remainders.astype(
        dtype
    )


def _pack(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Compress a block, delta-encoding and byte-shuffling its sorted keys so that leading zeros compress well."""
    deltas = np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8)
    return pa.compress(
        deltas.T.tobytes() + counts.astype(np.float64).tobytes(), "zstd", asbytes=True
    )


def _unpack(
    packed: pa.Buffer, n_keys: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(
        pa.decompress(packed, 8 * n_keys * (1 + width), "zstd"), np.uint8
    )
    deltas = np.frombuffer(raw[: 8 * n_keys].reshape(8, -1).T.tobytes(), np.uint64)
    return np.cumsum(deltas), raw[8 * n_keys :].view(np.float64).reshape(width, -1)
