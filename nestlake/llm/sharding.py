"""A uniform shuffle into shards of exact sizes, through a hypergeometric communication matrix (Gustedt, 2008).

Under a uniform permutation, the numbers of rows that go from each part of the input to each part of the output follow a
multivariate hypergeometric law. So that matrix is drawn first, from the parts' sizes alone. Each part then permutes its
rows and sends exactly so many to each destination, which permutes what it receives. No global sort is needed.

Every row gets a random *draw*, whose low bits are its part and whose order is the part's permutation. So the parts are
permuted and cut up on the draws alone, and the rows themselves move only once. A destination is a *lane*: a run of
slots in a shard. So no task holds a whole shard, however few shards there are. Only built-in functions touch the rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    element_at,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from nestlake.functions.arrays import array_literal
from nestlake.functions.names import quote_identifier
from nestlake.scratch import materialize
from nestlake.session import get_shuffle_partitions

ROWS_PER_LANE = 100_000

_NUM_PARTS = 256
# These bound the matrix, which is drawn on one machine and broadcast. Beyond them lanes grow and their sorts spill.
_MIN_LANES, _MAX_LANES = 1024, 16_384
_MAX_CELLS = _NUM_PARTS * _MAX_LANES


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Give every row a ``shard`` from 0 and a gapless ``slot`` in it, in random order. Sizes are at most one apart.

    All columns are kept, but for any that already have these two names. Nulls and long values are just values, every
    repeated row gets a place of its own, and with fewer rows than shards the last shards stay empty. Randomness comes
    from hashing each row's content with the ``seed``, so a recomputed task sends the same rows to the same places.
    """
    if not 1 <= shards <= _MAX_CELLS:
        raise ValueError(
            f"the number of shards must lie between 1 and {_MAX_CELLS}, not {shards}"
        )
    drawn, draws = _with_distinct_draws(rows, seed)
    parts = min(_NUM_PARTS, _MAX_CELLS // shards)
    part = pmod("draw", lit(parts)).cast("int").alias("part")
    counted = dict(draws.groupBy(part).count().collect())
    part_sizes = np.array([counted.get(number, 0) for number in range(parts)], np.int64)
    lanes_per_shard = max(
        int(np.clip(part_sizes.sum() // ROWS_PER_LANE, _MIN_LANES, _MAX_LANES))
        // shards,
        1,
    )
    lane_sizes = _split_evenly(_split_evenly(part_sizes.sum(), shards), lanes_per_shard)
    matrix = sample_communication_matrix(
        part_sizes, lane_sizes.ravel(), np.random.default_rng(seed % 2**64)
    )

    routes = materialize(_build_routing_table(draws.select("draw", part), matrix))
    lane = element_at(
        "lanes", _bisect_right("first_draws", lane_sizes.size, col("draw"))
    )
    first_slots = array_literal(
        (lane_sizes.cumsum(axis=1) - lane_sizes).ravel().tolist(), "bigint"
    )
    in_lane = Window.partitionBy("lane").orderBy(xxhash64("draw"), "draw")
    placed = (
        drawn.select("row", "draw", part)
        .join(broadcast(routes), "part")
        .select("row", "draw", lane.alias("lane"))
        .repartitionById(get_shuffle_partitions(rows.sparkSession), "lane")
        .withColumn("slot", first_slots[col("lane")] + row_number().over(in_lane) - 1)
    )
    kept = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return placed.select(
        *kept, floor(col("lane") / lanes_per_shard).cast("int").alias("shard"), "slot"
    )


def sample_communication_matrix(
    supplies: np.ndarray, demands: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Random counts with the given row and column sums, distributed as under a uniform permutation."""
    matrix = np.zeros((len(supplies), len(demands)), np.int64)
    for source, supply in enumerate(supplies):
        matrix[source] = multivariate_hypergeometric(demands, int(supply), random)
        demands = demands - matrix[source]
    return matrix


def multivariate_hypergeometric(
    colours: np.ndarray, wanted: int, random: np.random.Generator
) -> np.ndarray:
    """How many balls of each colour are among the ``wanted`` ones, taken without replacement. Counts may be 64-bit.

    NumPy's own sampler stops at a billion balls. Here every ball is picked independently, which gives a uniform subset
    of about the right size. If it is too large the choice goes on inside it, and otherwise among the other balls.
    """
    taken = np.zeros_like(colours)
    while wanted:
        picked = random.binomial(colours, wanted / colours.sum())
        if picked.sum() > wanted:
            colours = picked
        else:
            taken = taken + picked
            colours = colours - picked
            wanted = wanted - int(picked.sum())
    return taken


def _with_distinct_draws(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Each ``row`` with a ``draw`` that no other has, and the draws alone."""
    nested = (ArrayType, MapType, StructType, VariantType)
    content = [
        (to_json if isinstance(f.dataType, nested) else col)(quote_identifier(f.name))
        for f in rows.schema
    ]
    drawn = rows.select(
        struct("*").alias("row"), xxhash64(lit(seed), *content).alias("draw")
    )
    while True:
        draws = materialize(drawn.groupBy("draw").count())
        if (repeated := draws.filter("count > 1")).isEmpty():
            return drawn, draws
        # Equal rows draw alike. They are numbered, durably, and draw again by their number.
        repeated = materialize(repeated)
        again = xxhash64("draw", monotonically_increasing_id())
        numbered = materialize(
            drawn.join(repeated, "draw", "left_semi").withColumn("draw", again)
        )
        drawn = drawn.join(repeated, "draw", "left_anti").unionByName(numbered)


def _build_routing_table(draws: DataFrame, matrix: np.ndarray) -> DataFrame:
    """For each ``part``, the ``lanes`` that it sends to and the ``first_draws`` of the runs that they get.

    A part's draws are put in order and cut by its row of the matrix, so the result has at most one entry per cell.
    """
    run_ends = array_literal(matrix.cumsum(axis=1).tolist(), "array<bigint>")
    quotas = draws.sparkSession.range(1, numPartitions=1).select(
        posexplode(run_ends).alias("part", "run_ends")
    )
    runs = sort_array(collect_list(struct("first_draw", "lane")))
    return (
        draws.withColumn(
            "rank", row_number().over(Window.partitionBy("part").orderBy("draw")) - 1
        )
        .join(broadcast(quotas), "part")
        .groupBy(
            "part",
            _bisect_right("run_ends", matrix.shape[1], col("rank")).alias("lane"),
        )
        .agg(F.min("draw").alias("first_draw"))
        .groupBy("part")
        .agg(runs.lane.alias("lanes"), runs.first_draw.alias("first_draws"))
    )


def _split_evenly(totals: np.ndarray, count: int) -> np.ndarray:
    """Each total as ``count`` whole shares along a new axis, the larger ones first."""
    return (totals[..., None] + np.arange(count)[::-1]) // count


def _bisect_right(ascending: str, size: int, value: Column) -> Column:
    """How many of the ``size`` entries of an ascending array are at most ``value``, by binary search."""
    steps = array_literal(
        [1 << power for power in reversed(range(size.bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda found, step: when(
            get(ascending, found + step - 1) <= value, found + step
        ).otherwise(found),
    )
