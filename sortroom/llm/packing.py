"""Bin-pack document chunks into as few training sequences as possible, without splitting them.

Chunks are randomly partitioned into shards. Each shard is a representative sample of the lengths,
so packing shards independently costs about half a sequence per shard. Every shard is packed by an
island-model genetic algorithm, with one Spark group per island. Between epochs, a shuffle migrates
each island's best packing to the next island in a ring. A shard keeps evolving while its sequence
count improves, so hard shards get a longer search than easy ones.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sortroom.common.scaling import broadcast_if_small
from sortroom.common.scratch import materialize
from sortroom.llm.grouping_ga import Island
from sortroom.llm.staging import Staging

_TASKS_PER_CORE = 32
_ISLANDS_PER_TASK = 128
_INDIVIDUALS_SCHEMA = (
    "shard bigint, island int, lengths array<int>, packing array<int>, cost array<bigint>, "
    "lower_bound bigint, last_gain bigint"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Search parameters for the genetic algorithm.

    A shard stops at its lower bound, after `n_epochs` consecutive epochs without reducing its
    sequence count, or after `max_epochs` in total. An island starts with `n_children` offspring per
    epoch, doubled for each epoch up to its last improvement and capped at `max_children`.
    """

    shard_pieces: int = 16_384
    n_islands: int = 3
    population: int = 5
    n_epochs: int = 3
    max_epochs: int = 40
    n_children: int = 20
    max_children: int = 160
    seed: int = 0


def pack(
    chunks: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `chunks`.

    Each sequence is contiguous from offset 0 with a total `length` of at most `capacity`, and no
    shard uses more sequences than best-fit decreasing would. Every row is placed once, including
    duplicates, and existing `sequence_id` and `offset` columns are replaced. Raises `ValueError`
    if a length is null, below 1 or above the capacity. The placement of equal-length chunks, and
    therefore the layout, depends on the input partitioning.
    """
    length = F.col("length")
    indexed_chunks = materialize(
        chunks.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("piece_no"),
            length,
            F.struct("*").alias("row"),
        )
    )
    n_short, n_invalid = indexed_chunks.agg(
        F.count_if(length < capacity),
        F.count_if(length.isNull() | ~length.between(1, capacity)),
    ).first()
    if n_invalid:
        raise ValueError(f"{n_invalid} pieces have no length between 1 and {capacity}")

    n_shards = max(1, math.ceil(n_short / config.shard_pieces))
    shards = materialize(
        indexed_chunks.filter(length < capacity)
        .groupBy(F.pmod(F.xxhash64("piece_no"), F.lit(n_shards)).alias("shard"))
        .agg(
            F.sort_array(F.collect_list(F.struct("piece_no", "length"))).alias("items")
        )
    )
    sequence_window = Window.partitionBy("shard", "bin").orderBy("piece_no")
    placements = (
        shards.join(_find_best_packings(shards, n_shards, capacity, config), "shard")
        .select(
            "shard", F.inline(F.arrays_zip("items", "packing")).alias("item", "bin")
        )
        .select("shard", "bin", "item.*")
        .select(
            "piece_no",
            F.first("piece_no").over(sequence_window).alias("sequence_id"),
            (F.sum(length).over(sequence_window) - length).alias("offset"),
        )
    )
    return indexed_chunks.join(placements, "piece_no", "left").select(
        "row.*",
        F.coalesce("sequence_id", "piece_no").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its `ids` and the `doc_ids` and `offsets` of its chunks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    all_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            all_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _find_best_packings(
    shards: DataFrame, n_shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    individuals = shards.select(
        "shard",
        F.explode(F.sequence(F.lit(0), F.lit(config.n_islands - 1))).alias("island"),
        F.col("items.length").cast("array<int>").alias("lengths"),
    )
    # Islands are small but CPU-intensive, so their partitions must not be coalesced by size.
    n_cores = shards.sparkSession.sparkContext.defaultParallelism
    n_islands = n_shards * config.n_islands
    n_tasks = max(
        min(n_islands, n_cores * _TASKS_PER_CORE), n_islands // _ISLANDS_PER_TASK
    )
    finished = []
    with Staging(shards.sparkSession) as staging:
        for epoch in range(config.max_epochs):
            individuals = staging.write(
                individuals.repartition(n_tasks, "shard", "island")
                .groupBy("shard", "island")
                .applyInArrow(
                    _make_epoch_runner(epoch, capacity, config), _INDIVIDUALS_SCHEMA
                )
            )
            active_shards = staging.write(
                _get_improving_shards(individuals, epoch - config.n_epochs)
            )
            if active_shards.isEmpty():
                break
            active_shards = broadcast_if_small(active_shards)
            finished.append(individuals.join(active_shards, "shard", "anti"))
            individuals = individuals.join(active_shards, "shard", "semi")
        individuals = reduce(lambda acc, df: acc.union(df), finished, individuals)
        best_packing = F.min(F.struct("cost", "packing"))["packing"]
        return materialize(
            individuals.groupBy("shard").agg(best_packing.alias("packing"))
        )


def _get_improving_shards(individuals: DataFrame, since_epoch: int) -> DataFrame:
    """Return shards above their lower bound whose sequence count improved after `since_epoch`."""
    best = F.min(F.struct(F.col("cost")[0].alias("n_bins"), "last_gain")).alias(
        "record"
    )
    return (
        individuals.groupBy("shard", "lower_bound")
        .agg(best)
        .filter(F.col("record.n_bins") > F.col("lower_bound"))
        .filter(F.col("record.last_gain") > since_epoch)
        .select("shard")
    )


def _make_epoch_runner(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[..., pa.Table]:
    """Build a UDF that evolves an island, emitting its survivors and copying the best to the next.

    The output depends only on the seed and the input rows, so task retries are deterministic.
    """

    def evolve_island(key: tuple[pa.Scalar, ...], individuals: pa.Table) -> pa.Table:
        shard, island_id = (part.as_py() for part in key)
        lengths = individuals["lengths"].drop_null()[0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard, island_id, epoch])
        island = Island(lengths, capacity, rng)
        if epoch == 0:
            packings, last_improved_epoch = island.founders(config.population), -1
        else:
            incoming = (packing.values.to_numpy() for packing in individuals["packing"])
            packings = sorted(incoming, key=np.ndarray.tobytes)
            n_bins = (cost[0] for cost in individuals["cost"].to_pylist())
            _, last_improved_epoch = min(
                zip(n_bins, individuals["last_gain"].to_pylist())
            )
        n_children = min(
            config.max_children, config.n_children << (last_improved_epoch + 1)
        )
        survivors = island.evolve(packings, config.population, n_children)
        if survivors[0].max() < min(packing.max() for packing in packings):
            last_improved_epoch = epoch
        packings = [*survivors, survivors[0]]
        target_islands = [island_id] * len(survivors) + [
            (island_id + 1) % config.n_islands
        ]
        return pa.table(
            {
                "shard": [shard] * len(packings),
                "island": pa.array(target_islands, pa.int32()),
                "lengths": pa.array(
                    [lengths] + [None] * len(survivors), pa.list_(pa.int32())
                ),
                "packing": pa.array([packing.astype(np.int32) for packing in packings]),
                "cost": [island.cost(packing) for packing in packings],
                "lower_bound": [island.lower_bound] * len(packings),
                "last_gain": [last_improved_epoch] * len(packings),
            }
        )

    return evolve_island
