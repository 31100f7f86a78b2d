"""State visit probabilities for a random walk on an absorbing Markov chain.

The expected number of visits to a state equals the probability of reaching it times the expected
number of visits starting from it. For a chain estimated from complete walks, the expected visits
match the observed visits exactly, so only the second factor has to be computed, and only for
states on a cycle.

That factor is the diagonal of the fundamental matrix, the inverse of I - Q, where Q holds the
transition probabilities. Each connected component of the cyclic subgraph has its own matrix, which
is split into square tiles and inverted by block Gauss-Jordan elimination. A task holds four tiles
at a time, regardless of graph size.
"""

from contextlib import ExitStack
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.operators.graphs import connected_components
from cartload.operators.joins import lookup
from cartload.operators.ordering import with_positions
from cartload.session import materialize, materialized, shuffle_partitions

# Maximum number of states per tile side, which limits a tile to 2 MiB.
TILE_STATES = 512

# Each `component` has its own matrix of `blocks` x `blocks` tiles.
_TILE_KEY = ["component", "blocks", "row", "column"]


def visit_probabilities(
    transition_counts: DataFrame, tile_size: int = TILE_STATES
) -> DataFrame:
    """Return the `probability` that a walk from the start visits each `state` before it ends.

    `transition_counts` has the number of `walks` per `origin` and `target`, counted over complete
    walks. A null origin marks the start of a walk and a null target marks its end.
    """
    total_walks = (
        transition_counts.filter("origin IS NULL").agg(F.sum("walks")).scalar()
    )
    visits = (
        transition_counts.dropna(subset="origin")
        .groupBy("origin")
        .agg(F.sum("walks").alias("visits"))
    )
    transitions = lookup(transition_counts.dropna(), visits, ["origin"]).selectExpr(
        "origin", "target", "walks / visits AS share"
    )
    self_visits = _expected_self_visits(
        _prune_acyclic_transitions(transitions), tile_size
    )
    probability = F.col("visits") / total_walks / F.coalesce("stays", F.lit(1))
    return visits.join(self_visits, "origin", "left").select(
        F.col("origin").alias("state"), probability.alias("probability")
    )


def _prune_acyclic_transitions(transitions: DataFrame) -> DataFrame:
    """Drop transitions from states with no incoming edges or to states with no outgoing edges.

    Each iteration can expose more of them. Any that remain only affect performance, so pruning
    stops once an iteration removes 10% or less.
    """
    transitions = materialize(transitions)
    previous_count = transitions.count()
    while True:
        with_incoming = transitions.selectExpr("target AS origin").distinct()
        with_outgoing = transitions.selectExpr("origin AS target").distinct()
        transitions = materialize(
            lookup(
                lookup(transitions, with_incoming, ["origin"]),
                with_outgoing,
                ["target"],
            )
        )
        current_count = transitions.count()
        if current_count >= 0.9 * previous_count:
            return transitions
        previous_count = current_count


def _expected_self_visits(transitions: DataFrame, tile_size: int) -> DataFrame:
    """Return each state as `origin`, with `stays`, its expected visits on a walk starting there."""
    states = materialize(_assign_states_to_tiles(transitions, tile_size))
    tiles = _build_matrix_tiles(transitions, states)

    @F.arrow_udf("array<double>")
    def extract_diagonal(cells: pa.Array) -> pa.Array:
        flat_tiles = map(np.frombuffer, cells.to_pylist())
        return pa.array([tile[:: isqrt(len(tile)) + 1].tolist() for tile in flat_tiles])

    with ExitStack() as stack:
        for pivot in range(states.agg(F.max("blocks")).first()[0] or 0):
            with stack.pop_all():
                eliminated = materialized(
                    transitions.sparkSession, _eliminate_pivot(tiles, pivot)
                )
                tiles = stack.enter_context(eliminated)
        diagonal_entries = tiles.filter("row = column").select(
            "component",
            "row",
            F.posexplode(extract_diagonal("cells")).alias("place", "stays"),
        )
        self_visits = states.join(diagonal_entries, ["component", "row", "place"])
        return materialize(self_visits.select("origin", "stays"))


def _assign_states_to_tiles(transitions: DataFrame, tile_size: int) -> DataFrame:
    """Return each state as `origin`, with its tile `row`, offset (`place`) and tile size (`side`)."""
    nodes = transitions.selectExpr("explode(array(origin, target)) AS node").distinct()
    joined = nodes.join(
        connected_components(transitions.select("origin", "target")), "node", "left"
    )
    node_components = joined.withColumn("component", F.coalesce("component", "node"))
    return with_positions(node_components, ["component"], ["node"]).selectExpr(
        "node AS origin",
        "component",
        f"ceil(total / {tile_size}) AS blocks",
        f"least(total, {tile_size}) AS side",
        f"preceding DIV {tile_size} AS row",
        f"preceding % {tile_size} AS place",
    )


def _build_matrix_tiles(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Build the `cells` of each non-empty tile of I - Q, padding the last with the identity."""
    targets = states.selectExpr(
        "origin AS target", "row AS column", "place AS target_place"
    )
    entries = transitions.unionByName(
        states.selectExpr("origin", "origin AS target", "0D AS share")
    )
    indexed_entries = (
        entries.join(states, "origin").join(targets, "target").drop("origin", "target")
    )

    def build_tile(group: pa.Table) -> pa.Table:
        cells = np.eye(group["side"][0].as_py()) * (
            group["row"][0] == group["column"][0]
        )
        indices = group["place"].to_numpy(), group["target_place"].to_numpy()
        np.subtract.at(cells, indices, group["share"].to_numpy())
        return group.select(_TILE_KEY)[:1].append_column("cells", [[cells.tobytes()]])

    schema = indexed_entries.selectExpr(
        *_TILE_KEY, "binary(NULL) AS cells"
    ).schema.toNullable()
    return indexed_entries.groupBy(*_TILE_KEY).applyInArrow(build_tile, schema)


def _eliminate_pivot(tiles: DataFrame, pivot: int) -> DataFrame:
    """Run one step of the in-place inversion on every matrix with a tile row at index `pivot`.

    Each tile is grouped with the pivot tile, the pivot-row tile in its column and the pivot-column
    tile in its row.
    """

    def build_replication_expr(axis: str) -> str:
        return f"explode(if({axis} = {pivot}, sequence(0, blocks - 1), array({axis})))"

    def update_tile(group: pa.Table) -> pa.Table:
        row = group["row"][0].as_py()
        column = group["column"][0].as_py()
        source_tiles = {}
        for source, cells in zip(
            group["source"].to_pylist(), group["cells"].to_pylist()
        ):
            source_tiles[tuple(source)] = np.frombuffer(cells).reshape(
                isqrt(len(cells) // 8), -1
            )
        identity = np.eye(len(source_tiles[pivot, pivot]))
        pivot_row_tile = (
            identity if column == pivot else source_tiles.get((pivot, column))
        )
        pivot_column_tile = (
            -identity if row == pivot else source_tiles.get((row, pivot))
        )
        tile = None if pivot in (row, column) else source_tiles.get((row, column))
        if pivot_row_tile is not None and pivot_column_tile is not None:
            delta = pivot_column_tile @ np.linalg.solve(
                source_tiles[pivot, pivot], pivot_row_tile
            )
            tile = -delta if tile is None else tile - delta
        cells = pa.array([] if tile is None else [tile.tobytes()], pa.binary())
        return group.select(_TILE_KEY)[: len(cells)].append_column("cells", cells)

    updated = (
        tiles.filter(f"blocks > {pivot}")
        .withColumn("source", F.array("row", "column"))
        .withColumn("row", F.expr(build_replication_expr("row")))
        .withColumn("column", F.expr(build_replication_expr("column")))
        .repartition(shuffle_partitions(tiles.sparkSession), *_TILE_KEY)
        .groupBy(*_TILE_KEY)
        .applyInArrow(update_tile, tiles.schema)
    )
    return (
        updated.union(tiles.filter(f"blocks <= {pivot} AND row = column"))
        if pivot
        else updated
    )
