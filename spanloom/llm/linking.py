"""Find connected components of similar members within each group, without enumerating all pairs.

A group that fits in one block is processed by a single task, which skips comparisons between members that are already
connected and emits one edge per member. A larger group is hash-partitioned into blocks, and a few members (the hubs)
are replicated to every block. In a large group of duplicates, almost all members connect to the same hub. The rest
are then compared against every block, so no connection is missed and no task holds more than two blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    nvl,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spanloom.llm.arrays import run_start_mask
from spanloom.operators.sizing import MaterializedTable, materialize
from spanloom.operators.skew import join_with_aggregate

Test = Callable[[int, np.ndarray], np.ndarray]
"""Similarity predicate: given a row index and candidate row indices in a block, return a mask of similar candidates."""

_NUM_HUBS = 8
_NO_HUB = np.iinfo(np.int64).max


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Yield the blocks completed by each batch. Input rows must be sorted by `group` and `block`."""
    remainder = None
    for batch in batches:
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        block_starts = np.flatnonzero(
            run_start_mask(rows["group"].to_numpy(), rows["block"].to_numpy())
        ).tolist()
        yield [rows[start:stop] for start, stop in pairwise(block_starts)]
        remainder = rows[block_starts[-1] :]
    if remainder is not None:
        yield [remainder]


def _connect_block(block: pa.RecordBatch, is_similar: Test) -> np.ndarray:
    """Return each row's group and node, and the minimum node and minimum hub in its connected component."""
    nodes, is_hub, is_probe = (
        block[name].to_numpy(zero_copy_only=False)
        for name in ("node", "is_hub", "asks")
    )
    labels = np.arange(len(nodes))
    is_unvisited = np.ones(len(nodes), bool)
    for row in np.flatnonzero(is_probe).tolist():
        is_unvisited[row] = False
        candidates = np.flatnonzero(is_unvisited & (labels != labels[row]))
        if len(candidates):
            should_merge = np.zeros(len(nodes), bool)
            should_merge[labels[candidates[is_similar(row, candidates)]]] = True
            labels[should_merge[labels]] = labels[row]
    roots, hubs = np.full((2, len(nodes)), _NO_HUB)
    np.minimum.at(roots, labels, nodes)
    np.minimum.at(hubs, labels[is_hub], nodes[is_hub])
    return np.stack((block["group"].to_numpy(), nodes, roots[labels], hubs[labels]))


def _connect_blocks(
    make_test: Callable[[pa.RecordBatch], Test], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for blocks in filter(None, _iter_blocks(batches)):
        columns = np.concatenate(
            [_connect_block(block, make_test(block)) for block in blocks], axis=1
        )
        yield pa.record_batch(list(columns), ["group", "node", "root", "hub"])


def _index_sequence(count_col: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count_col) - 1)


def _hash_bucket(n_buckets: Column | str) -> Column:
    return pmod(xxhash64("node"), n_buckets)


def _find_unconnected_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members that are not connected to their group's most common hub."""
    hub_links = components.where(col("hub") != _NO_HUB)
    most_common_hub = max_by("hub", struct("count", "hub")).alias("hub")
    main_hubs = (
        hub_links.groupBy("group", "hub").count().groupBy("group").agg(most_common_hub)
    )
    connected = join_with_aggregate(hub_links, main_hubs, ["group", "hub"], "left_semi")
    return members.join(connected, ["group", "node"], "left_anti")


def _build_block_pairs(
    members: DataFrame, unconnected: DataFrame, block_count: Column
) -> DataFrame:
    """Pair each block of unconnected members (the probe side) with each block of their group, one block per pair."""
    probe_block_counts = MaterializedTable(
        unconnected.groupBy("group").agg(block_count.alias("stray_blocks"))
    ).for_join()
    probe_side = unconnected.join(probe_block_counts, "group").withColumns(
        {
            "visiting": _hash_bucket("stray_blocks"),
            "visited": explode(_index_sequence("blocks")),
            "asks": lit(True),
        }
    )
    build_side = members.join(probe_block_counts, "group").withColumns(
        {
            "visiting": explode(_index_sequence("stray_blocks")),
            "visited": _hash_bucket("blocks"),
            "asks": lit(False),
        }
    )
    block_id = col("visiting") * col("blocks") + col("visited")
    return probe_side.unionByName(build_side).withColumns(
        {"block": block_id, "is_hub": lit(False)}
    )


def link_within_groups(
    members: DataFrame, make_test: Callable[[pa.RecordBatch], Test], block_weight: int
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connected components as all similar pairs within each group.

    `members` must have the bigint columns `group`, `node` and `weight`, plus any columns `make_test` reads from a
    block. The total weight of a block is about `block_weight`, or the weight of eight members if that is larger.
    """

    def find_components(blocked_members: DataFrame) -> DataFrame:
        partitioned = blocked_members.repartition(
            "group", "block"
        ).sortWithinPartitions("group", "block", desc("is_hub"), "node")
        schema = "group bigint, node bigint, root bigint, hub bigint"
        return partitioned.mapInArrow(partial(_connect_blocks, make_test), schema)

    members = materialize(members)
    block_count = ceil(
        F.sum(least("weight", lit(block_weight // _NUM_HUBS + 1))) / block_weight
    )
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), block_count.alias("blocks")
    )
    large_groups = MaterializedTable(group_sizes.where("blocks > 1"))
    assigned_block = array(_hash_bucket(nvl("blocks", lit(1))))
    components = find_components(
        members.join(large_groups.for_join(), "group", "left")
        .withColumn(
            "is_hub",
            (pmod(xxhash64("group", "node"), "size") < _NUM_HUBS).eqNullSafe(True),
        )
        .withColumn(
            "block",
            explode(
                when(col("is_hub"), _index_sequence("blocks")).otherwise(assigned_block)
            ),
        )
        .withColumn("asks", lit(True))
    )
    if large_groups.count:
        components = materialize(components)
        large_group_members = members.join(large_groups.for_join(), "group")
        unconnected = materialize(
            _find_unconnected_members(large_group_members, components)
        )
        components = components.unionByName(
            find_components(
                _build_block_pairs(large_group_members, unconnected, block_count)
            )
        )
    return components.select("node", "root")
