"""A row's place on a Hilbert curve through several of its columns, in built-in functions only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ordered import apply_range_partitioned_window

# The table of steps has d * 4^d entries for d dimensions, and each axis has 2^bits - 1 edges.
MAX_DIMENSIONS = 5
MAX_BITS = 12


def compute_quantile_edges(
    rows: DataFrame, axes: Sequence[str], bits: int, row_count: int
) -> list[list]:
    """For each axis, the ``2^bits - 1`` values that cut all rows into equally full cells.

    The edges are exact and keep the order of any sortable type, null first. Values are counted
    before they are sorted, so a very common one is a single row.
    """
    cells = 1 << bits
    one_at_a_time = [
        F.struct(
            F.lit(number).alias("axis"),
            *(
                F.when(F.lit(other == axis), F.col(other)).alias(other)
                for other in axes
            ),
        )
        for number, axis in enumerate(axes)
    ]
    counts = (
        rows.select(F.inline(F.array(*one_at_a_time))).groupBy("axis", *axes).count()
    )
    ranked = apply_range_partitioned_window(
        counts, ["axis"], axes, running={"through": "count"}
    )
    reached = f"* {cells} div {max(row_count, 1)}"
    on_edges = ranked.selectExpr(
        "*", f"through {reached} - (through - count) {reached} as edges"
    ).filter("edges > 0")
    edges = [[] for _ in axes]
    for row in sorted(on_edges.collect(), key=lambda row: row.through):
        edges[row.axis] += [row[axes[row.axis]]] * row.edges
    return [(found or [None] * cells)[:-1] for found in edges]


def _build_transition_table(dimensions: int) -> list[int]:
    """The curve as a state machine that descends one level of the grid per step.

    A state is the corner at which the curve enters a cube and the axis along which it leaves
    (Hamilton, "Compact Hilbert Indices", 2006). Entry ``state * 2^d + subcube`` holds
    ``next state * 2^d + turn``, where the turn says when the curve visits that subcube.
    """
    corners = 1 << dimensions

    def gray(number: int) -> int:
        return number ^ number >> 1

    def rotated(corner: int, by: int) -> int:
        return (corner << by | corner >> dimensions - by) % corners

    steps = [0] * (dimensions * corners * corners)
    for state in range(dimensions * corners):
        axis, entry = divmod(state, corners)
        for turn in range(corners):
            subcube = entry ^ rotated(gray(turn), axis + 1)
            inner_entry = gray((turn - 1) & ~1) if turn else 0
            odd_turn = (turn - 1) | 1
            inner_axis = (
                (gray(odd_turn) ^ gray(odd_turn + 1)).bit_length() - 1 if turn else 0
            )
            next_axis = (axis + inner_axis + 1) % dimensions
            next_state = next_axis * corners + (entry ^ rotated(inner_entry, axis + 1))
            steps[state * corners + subcube] = next_state * corners + turn
    return steps


def with_curve_index(
    rows: DataFrame, axes: Sequence[str], edges: Sequence[list]
) -> DataFrame:
    """``rows`` with ``curve_index``; cells that follow each other on the curve are neighbours.

    A value's cell is the number of edges below it. Each level takes one step of a binary search
    among the edges of every axis, and the answers together name the subcube to descend into.
    """
    bits = len(edges[0]).bit_length()
    corners = 1 << len(axes)
    steps = F.expr(f"array({', '.join(map(str, _build_transition_table(len(axes))))})")
    edges_of = {
        axis: F.lit(values).cast(f"array<{rows.schema[axis].dataType.simpleString()}>")
        for axis, values in zip(axes, edges)
    }
    cell_of = {axis: f"{axis}_cell" for axis in axes}

    def halved(axis: str, levels_below: int) -> Column:
        lower_half = F.col(cell_of[axis]) * 2
        edge = F.element_at(edges_of[axis], F.shiftleft(lower_half + 1, levels_below))
        return lower_half + F.coalesce(
            F.col(axis) > edge, F.col(axis).isNotNull()
        ).cast("int")

    subcube = sum(
        F.col(cell) % 2 * (1 << place) for place, cell in enumerate(cell_of.values())
    )
    turn = F.col("step") % corners
    placed = rows.withColumns(
        dict.fromkeys([*cell_of.values(), "step", "curve_index"], F.lit(0))
    )
    for levels_below in reversed(range(bits)):
        placed = (
            placed.withColumns(
                {cell_of[axis]: halved(axis, levels_below) for axis in axes}
            )
            .withColumn("step", F.get(steps, F.col("step") - turn + subcube))
            .withColumn(
                "curve_index", F.col("curve_index").cast("bigint") * corners + turn
            )
        )
    return placed.drop("step", *cell_of.values())
