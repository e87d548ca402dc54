"""Copies of a record dropped from endless streams with a small state.

Remembering every position read takes memory without end.  Offsets of a topic
partition arrive almost without gaps, so this keeps the *ranges* of offsets
seen: a partition without gaps needs the same few numbers after a day and
after ten years, and the state grows only with the gaps.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

LANES = 8


def add_to_ranges(ranges: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add integers to the sorted ranges ``[[first, last], ...]`` of those seen so far.

    Returns the new ranges, which neither touch nor overlap, and the indices of
    the values not seen before, in order; of equal values only the first counts.
    """
    different, at = np.unique(values, return_index=True)
    before = np.searchsorted(ranges[:, 0], different, side="right") - 1
    seen = before >= 0
    seen[seen] = different[seen] <= ranges[before[seen], 1]
    fresh = different[~seen]
    spans = np.concatenate([ranges, np.column_stack([fresh, fresh])])
    spans = spans[np.argsort(spans[:, 0])]
    opens = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > spans[:-1, 1] + 1])[: len(spans)])
    closes = np.append(opens[1:], len(spans))[: len(opens)] - 1
    return np.column_stack([spans[opens, 0], spans[closes, 1]]), np.sort(at[~seen])


def first_deliveries(records: DataFrame, lanes: int = LANES) -> DataFrame:
    """The records of a stream without repeated ones (same topic, partition and offset).

    Nothing is lost for arriving late: a record that fills an old gap is new.
    Records without an offset cannot be told apart and are all kept.  Offsets
    are dealt in turn to ``lanes`` groups per partition, so a busy partition is
    several tasks, each with a range of its own.  Use it where the query writes in append
    mode; ``lanes`` must stay the same for a checkpoint.
    """
    instants = [f.name for f in records.schema if isinstance(f.dataType, T.TimestampType)]
    lane = F.pmod(F.col("offset"), F.lit(lanes)).alias("_lane")
    # Instants travel as numbers, so that no clock change of the session's time zone can move them.
    plain = records.select(*[F.unix_micros(c).alias(c) if c in instants else F.col(c) for c in records.columns], lane)

    def unseen(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        ranges = np.frombuffer(state.get[0], dtype=np.int64).reshape(-1, 2) if state.exists else np.empty((0, 2), dtype=np.int64)
        for part in parts:
            if part["offset"].isna().any():  # then all of the group's are
                yield part
                continue
            ranges, new = add_to_ranges(ranges, part["offset"].to_numpy(dtype=np.int64) // lanes)
            yield part.iloc[new]
        state.update((ranges.tobytes(),))

    kept = plain.groupBy("topic", "partition", "_lane").applyInPandasWithState(
        unseen, plain.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout
    )
    return kept.select(*[F.timestamp_micros(c).alias(c) if c in instants else F.col(c) for c in records.columns])
