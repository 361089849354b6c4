"""Vector compression: each vector becomes one small code for each of its parts.

Vectors are cut into equal parts, and every part is replaced by the nearest of a
few codebook entries.  The codebooks are fitted to all vectors by rounds of
assigning and averaging, in exact integer arithmetic, so the result doesn't
depend on how the rows are partitioned.

Components are rounded to integers, of which a dimension has few different ones.
Each block of rows therefore keeps, for every dimension, a dictionary of its
distinct values, and for every component the place in that dictionary.  A round
tabulates the squared differences of the distinct values to all entries; the
distances of whole parts are then only gathered and added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from warta.llm.common import checkpointed
from warta.shipping import ship_package

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: A component x is used as the integer floor(SCALE * x).
SCALE = 4096
#: Rows that share dictionaries at most, so a place in one fits 16 bits.
BLOCK_ROWS = 1 << 16


def to_integers(components: np.ndarray) -> np.ndarray:
    """(rows, dims) floats as integers, kept small enough for exact sums of squares.

    With 64 dimensions, only components beyond 46,000 in size are cut down.
    """
    most = math.isqrt((2**63 - 1) // max(1, components.shape[1])) // 8
    return np.clip(np.floor(components.astype(np.float64) * SCALE), -most, most).astype(np.int64)


def _with_dictionaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace vectors by dictionary places; a block's first row carries its dictionaries."""
    for whole in batches:
        for first in range(0, whole.num_rows, BLOCK_ROWS):
            batch = whole.slice(first, BLOCK_ROWS)
            rows = to_integers(batch.column("vector").flatten().to_numpy(zero_copy_only=False)
                               .reshape(batch.num_rows, -1))
            found = [np.unique(column, return_inverse=True) for column in rows.T]
            places = np.array([p for _, p in found], np.uint16).reshape(-1, len(rows)).T
            sizes = np.array([len(v) for v, _ in found], np.int64)
            dictionaries = np.concatenate([sizes, *(v for v, _ in found)]).tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array([p.tobytes() for p in places], pa.binary()),
                 pa.array([dictionaries] + [None] * (len(rows) - 1), pa.binary())],
                ["row", "places", "dictionaries"])


def _blocks(batches: Iterator[pa.RecordBatch], dims: int):
    """(rows, values of each dimension, places as (dims, rows)) for runs of equal dictionaries."""
    values: list[np.ndarray] = []
    for batch in batches:
        held = batch.column("dictionaries")
        starts = np.flatnonzero(held.is_valid().to_numpy(zero_copy_only=False)).tolist()
        for first, last in pairwise(sorted({0, *starts, batch.num_rows})):
            if held[first].is_valid:
                packed = np.frombuffer(held[first].as_buffer(), np.int64)
                values = np.split(packed[dims:], np.cumsum(packed[:dims])[:-1])
            rows = batch.slice(first, last - first)
            places = np.frombuffer(b"".join(rows.column("places").to_pylist()), np.uint16)
            yield rows, values, np.ascontiguousarray(places.reshape(last - first, dims).T)


def _nearest(values, places, entries: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest entry in the dimensions of ``part``, and the squared distance."""
    distance = np.zeros((places.shape[1], entries.shape[1]), np.int64)
    for d in part:
        distance += ((values[d][:, None] - entries[d]) ** 2)[places[d]]
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(best)), best]


def _parts(dims: int) -> list[np.ndarray]:
    return np.array_split(np.arange(dims), PARTS)


def _refitted(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floored mean of its parts; unused entries stay."""
    dims, n_entries = entries.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((2, dims, n_entries), np.int64)
        for _, values, places in _blocks(batches, dims):
            for part in _parts(dims):
                best, _ = _nearest(values, places, entries, part)
                for d in part:
                    size = len(values[d])
                    seen = np.bincount(best * size + places[d], minlength=n_entries * size)
                    seen = seen.reshape(n_entries, size)
                    total[d] += seen @ values[d]
                    count[d] += seen.sum(axis=1)
        used = np.nonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (*used, total[used], count[used])], ["d", "e", "total", "n"])

    found = (blocks.mapInArrow(totals, "d long, e long, total long, n long").groupBy("d", "e")
             .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")))
    entries = entries.copy()
    for row in found.collect():  # as many rows as there are numbers in the codebooks, at most
        entries[row.d, row.e] = int(row.total) // row.n
    return entries


def compress(df: DataFrame, vector: str = "embedding", key: str = "vec_id"
             ) -> tuple[DataFrame, np.ndarray]:
    """``df`` without ``vector`` but with ``code`` and ``error``, and the codebooks.

    ``code`` has one byte for each part, ``error`` is the squared distance between
    the vector and its code in integers.  The codebooks are an array (dimensions,
    entries); they start from those of the ``ENTRIES`` smallest keys.

    Rows are left out if their vector is null, holds a null, an infinity or a NaN,
    or differs in length from the vector with the smallest key.  If the length is no
    multiple of ``PARTS``, the first parts are longer by one.  Null keys come last.
    """
    ship_package(df.sparkSession)
    finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))  # NaN counts as larger
    kept = [c for c in df.columns if c not in (vector, "code", "error")]
    usable = df.where(finite)
    first = [r.v for r in usable.select(F.col(key).alias("k"), F.col(vector).alias("v"))
             .orderBy(F.asc_nulls_last("k"), "v").limit(ENTRIES).collect()]
    dims = len(first[0]) if first else 0
    rows = usable.where(F.size(vector) == dims).select(
        F.struct(*kept).alias("row"), F.col(vector).alias("vector"))
    blocks = checkpointed(rows.mapInArrow(_with_dictionaries, StructType([rows.schema["row"]]).add(
        "places", "binary").add("dictionaries", "binary")))

    first = [v for v in first if len(v) == dims]
    entries = to_integers(np.array(first, np.float64).reshape(len(first), dims)).T
    for _ in range(ROUNDS if first else 0):
        entries = _refitted(blocks, entries)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, values, places in _blocks(batches, dims):
            found = [_nearest(values, places, entries, part) for part in _parts(dims)]
            codes = np.array([best for best, _ in found], np.uint8).T
            yield pa.RecordBatch.from_arrays(
                [rows.column("row"), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.array(sum(error for _, error in found))], ["row", "code", "error"])

    coded_type = StructType([rows.schema["row"]]).add("code", "binary").add("error", "long")
    return blocks.mapInArrow(coded, coded_type).select(
        *(F.col("row")[c].alias(c) for c in kept), "code", "error"), entries


def listed(entries: np.ndarray) -> str:
    """All integers of the codebooks by part, entry and position within the part."""
    return ",".join(str(x) for part in _parts(len(entries)) for x in entries[part].T.ravel())
