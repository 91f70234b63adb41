"""Keyed hashing: reproducible random draws without generator state.

Every draw is a pure function of a key made of a seed, a purpose tag and the
row's identifiers. Retries, repartitioning and other engines therefore agree
on every sample, split and perturbation.

``h = int(md5("seed|tag|id|...")[:13], 16)`` is a 52-bit integer and
``u = h / 2**52`` lies in [0, 1) exactly as a double. Spark expressions and
DuckDB SQL compute the same ``h``.

Inside Arrow batches, where one row needs hundreds of draws (LIME masks),
a row's draws form a stream: one keyed ``h`` seeds SplitMix64 steps
``mix64(h + i G)``, vectorised with numpy.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_52 = float(2 ** 52)


def hash_key(*parts) -> Column:
    """The pipe-joined key string. Parts must be non-null integers or strings."""
    cols = [p if isinstance(p, Column) else F.lit(p) for p in parts]
    return F.concat_ws("|", *[c.cast("string") for c in cols])


def keyed_hash(*parts) -> Column:
    """52-bit non-negative hash of the key, as a long."""
    return F.conv(F.substring(F.md5(hash_key(*parts)), 1, 13), 16, 10).cast("long")


def py_keyed_hash(*parts) -> int:
    """The same hash in plain Python, for draws made inside Arrow batches."""
    key = "|".join(str(p) for p in parts)
    return int(hashlib.md5(key.encode("utf-8")).hexdigest()[:13], 16)


def mix64(x):
    """SplitMix64 finaliser over a numpy ``uint64`` array (wrapping arithmetic).

    Used to derive many well-mixed draws from one keyed hash inside an Arrow
    batch: ``mix64(base + j * GOLDEN)`` for counters ``j``.
    """
    import numpy as np

    x = np.asarray(x, dtype=np.uint64)
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(30))
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return x


# 2^64 divided by the golden ratio: the SplitMix64 counter step.
GOLDEN = 0x9E3779B97F4A7C15


def py_keyed_stream(n: int, *parts):
    """``n`` well-mixed 64-bit draws for counters 0..n-1 from one keyed hash.

    Element i is ``mix64(h(parts) + i G)``: a per-row stream of draws that,
    like every keyed draw, depends only on the key and the counter.
    """
    import numpy as np

    base = np.uint64(py_keyed_hash(*parts))
    with np.errstate(over="ignore"):
        return mix64(base + np.arange(n, dtype=np.uint64) * np.uint64(GOLDEN))


def py_keyed_streams(n: int, ids, *parts):
    """``py_keyed_stream`` of ``parts`` and each of ``ids``, one row for each id."""
    import numpy as np

    bases = np.array([py_keyed_hash(*parts, i) for i in ids], dtype=np.uint64)
    with np.errstate(over="ignore"):
        return mix64(bases[:, None] + np.arange(n, dtype=np.uint64) * np.uint64(GOLDEN))


def unit_interval(draws):
    """Uniform doubles in [0, 1) from 64-bit draws (their top 53 bits)."""
    import numpy as np

    return (np.asarray(draws, dtype=np.uint64) >> np.uint64(11)).astype(np.float64) / float(2 ** 53)
