"""Split records into shards of similar byte size using a fixed number of virtual slots.

A record's id always hashes to the same slot. A small, versioned map assigns slots to shards. When the
data or the shard count changes, the map is updated and only records in reassigned slots move.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, octet_length, pmod, xxhash64

from wardlight.llm.numbering import with_row_number
from wardlight.scaling.scratch import materialize
from wardlight.sources import files

_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """A versioned assignment of slots to shards 0 through `shards` - 1."""

    version: int
    shards: int
    shard_of_slot: list[int]

    def slot(self, id_column: str) -> Column:
        """Return each record's virtual slot."""
        return _hash_to_slot(id_column, len(self.shard_of_slot))

    def shard(self, id_column: str) -> Column:
        """Return each record's shard using a map-side lookup, without a shuffle."""
        return expr(f"array({', '.join(map(str, self.shard_of_slot))})")[
            self.slot(id_column)
        ]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots assigned to a different shard than in `previous`."""
        return np.flatnonzero(
            np.not_equal(self.shard_of_slot, previous.shard_of_slot)
        ).tolist()


def record_size(text_column: str = "text") -> Column:
    """Return the text's UTF-8 byte length plus one for a newline. Null or empty text has size 1."""
    return coalesce(octet_length(text_column), lit(0)).cast("long") + 1


def read_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Read a version of the slot map (the latest by default), or return None if it does not exist."""
    paths = files.glob_paths(
        spark, _slot_map_path(folder, "*" if version is None else f"{version:08d}")
    )
    return SlotMap(**files.read_json(spark, paths[-1])) if paths else None


def rebalance(
    records: DataFrame,
    folder: str,
    num_shards: int,
    slots: int = 4096,
    tolerance: float = 0.002,
    id_column: str = "doc_id",
    size_column: str = "size",
) -> SlotMap:
    """Rebalance the slot map in `folder` by total bytes per slot and write a new version.

    `slots` applies to the first version only. Rebalancing stops once no two shards differ by more
    than `tolerance` times the mean size. An unchanged map keeps its version. Null sizes count as 0.
    """
    spark = records.sparkSession
    current_map = read_slot_map(spark, folder) or SlotMap(0, 0, [_UNASSIGNED] * slots)
    weights = np.zeros(len(current_map.shard_of_slot))
    for slot, size in (
        records.groupBy(current_map.slot(id_column)).agg(F.sum(size_column)).collect()
    ):
        weights[slot] = size or 0
    # Add a small weight so that empty slots are also spread across shards for future records.
    weights += 1 / len(weights)
    assignments = _balance_slots(
        np.array(current_map.shard_of_slot), weights, num_shards, tolerance
    ).tolist()
    if (num_shards, assignments) == (current_map.shards, current_map.shard_of_slot):
        return current_map
    new_map = SlotMap(current_map.version + 1, num_shards, assignments)
    files.write_json(
        spark,
        _slot_map_path(folder, f"{new_map.version:08d}"),
        asdict(new_map),
        overwrite=False,
    )
    return new_map


def shard_records(
    records: DataFrame,
    folder: str,
    num_shards: int,
    id_column: str = "doc_id",
    size_column: str = "size",
) -> DataFrame:
    """Rebalance the slot map in `folder`, then add or replace `virtual_slot`, `shard` and `position`.

    Positions are consecutive from 0 within each shard, ordered by slot and id. All rows and columns
    are preserved. Duplicate texts are distributed like any other records. Rows with the same id,
    including null, share a slot but get distinct positions. Empty input produces an empty result.
    """
    records = materialize(records)
    slot_map = rebalance(
        records, folder, num_shards, id_column=id_column, size_column=size_column
    )
    sharded_df = records.withColumns(
        {"virtual_slot": slot_map.slot(id_column), "shard": slot_map.shard(id_column)}
    )
    return with_row_number(
        sharded_df, "shard", [id_column], "position", lit(len(slot_map.shard_of_slot))
    )


def write_slots(
    records: DataFrame, slot_map: SlotMap, path: str, id_column: str = "doc_id"
) -> None:
    """Append the records to a table partitioned by virtual slot. Rebalancing never rewrites it."""
    slotted_df = records.withColumn("virtual_slot", slot_map.slot(id_column))
    slotted_df.hint("rebalance", "virtual_slot").write.mode("append").partitionBy(
        "virtual_slot"
    ).parquet(path)


def read_shard(
    spark: SparkSession, path: str, slot_map: SlotMap, shard: int
) -> DataFrame:
    """Read one shard of a table written by `write_slots`. Partition pruning skips all other slots."""
    slots = [
        slot
        for slot, assigned_shard in enumerate(slot_map.shard_of_slot)
        if assigned_shard == shard
    ]
    return spark.read.parquet(path).filter(col("virtual_slot").isin(slots))


def _hash_to_slot(id_column: str, slots: int) -> Column:
    return pmod(xxhash64(id_column), lit(slots)).cast("int")


def _slot_map_path(folder: str, version: str) -> str:
    return files.join(folder, f"slot-map-{version}.json")


def _balance_slots(
    assignments: np.ndarray, weights: np.ndarray, num_shards: int, tolerance: float
) -> np.ndarray:
    """Place unassigned slots on the least-loaded shard, largest first, then greedily move slots to reduce imbalance."""
    assignments = np.where(assignments < num_shards, assignments, _UNASSIGNED)
    is_assigned = assignments != _UNASSIGNED
    loads = np.bincount(
        assignments[is_assigned], weights[is_assigned], num_shards
    ).astype(float)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -weights[slot]):
        assignments[slot] = loads.argmin()
        loads[assignments[slot]] += weights[slot]
    while np.ptp(loads) > tolerance * loads.mean():
        least_loaded = loads.argmin()
        gaps = loads[assignments] - loads[least_loaded]
        movable = np.flatnonzero(weights < gaps - 1e-9 * loads.mean())
        if not len(movable):
            break
        # From the most-loaded shard with a movable slot, pick the slot whose weight is closest to half the gap.
        slot = movable[
            np.lexsort((abs(weights - gaps / 2)[movable], -gaps[movable]))[0]
        ]
        loads[assignments[slot]] -= weights[slot]
        loads[least_loaded] += weights[slot]
        assignments[slot] = least_loaded
    return assignments
