"""Values dealt out to tasks in packed arrays, one row per batch and bucket.

Finding equal values among billions needs a shuffle of all of them. Packed as plain arrays, a value
costs its own eight bytes and little more, and tasks work on whole arrays.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

PACKED = "bucket int, owners binary, sizes binary, counts binary, values binary, tags binary"


def pack(bucket: np.ndarray, owner: np.ndarray, owners: np.ndarray, sizes: np.ndarray, values: np.ndarray,
          tags: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the values dealt to it, grouped by the set that owns them."""
    by = np.argsort(bucket.astype(np.min_scalar_type(int(bucket.max(initial=0)))), kind="stable")
    bucket, owner, values, tags = bucket[by], owner[by], values[by], tags[by]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else []
    rows = []
    for lo, hi in zip(cuts, cuts[1:]):
        heads = np.flatnonzero(np.diff(owner[lo:hi], prepend=-1))
        held = owner[lo:hi][heads]
        rows.append((int(bucket[lo]), owners[held].tobytes(), sizes[held].astype(np.int32).tobytes(),
                     np.diff(heads, append=hi - lo).astype(np.int32).tobytes(), values[lo:hi].tobytes(),
                     tags[lo:hi].tobytes()))
    columns = list(zip(*rows)) or [[]] * 6
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)],
                                      ["bucket", "owners", "sizes", "counts", "values", "tags"])


def unpack(batches: Iterable[pa.RecordBatch]):
    """All packed rows of a partition, as arrays per set part (owner, size, count) and per value."""
    kinds = {"owners": np.int64, "sizes": np.int32, "counts": np.int32, "values": np.uint64, "tags": np.uint16}
    parts = {name: [np.empty(0, kind)] for name, kind in kinds.items()}
    for batch in batches:
        for name, kind in kinds.items():
            parts[name] += [np.frombuffer(x.as_buffer(), kind) for x in batch.column(name)]
    return [np.concatenate(parts[name]) for name in kinds]
