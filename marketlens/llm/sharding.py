"""Assignment of rows to shards by jump consistent hashing.

The shard follows from a row's key and the number of shards alone. When one
shard is appended, a row either stays or moves to the new shard, and only
1 in n+1 moves. The hash is the one of Lamping and Veach, "A Fast, Minimal
Memory, Consistent Hash Algorithm".
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.llm.ranks import number_within

#: Multiplier of the 64-bit generator that the published hash steps through.
STEP = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, all keys stepping together."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    following = np.zeros(len(state), np.int64)
    while (moving := following < shards).any():
        shard[moving] = following[moving]
        state[moving] = state[moving] * STEP + np.uint64(1)
        share = float(1 << 31) / ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        following[moving] = ((shard[moving] + 1) * share).astype(np.int64)
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard, 0 to ``shards`` - 1, of a key column; a null key counts as a key of its own."""
    @pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(), shards))

    # Neighbouring ids are mixed first, so that they don't step through like states.
    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """All rows and columns of ``docs`` with ``shard``, ``slot`` and ``grown_shard``.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is the shard of the same row once one more shard is appended. Rows that
    share a key share its shard. Columns of ``docs`` by these three names are
    replaced.
    """
    placed = (docs.withColumn("shard", shard_of(F.col(key), shards))
              .withColumn("grown_shard", shard_of(F.col(key), shards + 1)))
    return number_within(placed, "shard", [key], "slot")
