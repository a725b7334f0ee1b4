"""Detection of overlapping sessions for the same child, a sign of duplicate logging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from storyhour.operators.relational import join_lookup

# Time is binned into grids whose cells are 2 ** grid microseconds long. Each grid in use is this
# many powers of two coarser than the previous one: 34 seconds, 9 minutes, 2.4 hours and so on.
GRID_STEP = 4
FINEST_GRID = 1


def find_overlapping_sessions(sessions: DataFrame) -> DataFrame:
    """Return one row per pair of a child's sessions that overlap for a positive duration.

    Two sessions overlap exactly when one starts during the other, so this uses a binned range join.
    Each interval covers at most two cells of the grid that fits its duration, and is joined only
    to sessions starting in those cells. Cost therefore scales with the number of overlaps rather
    than quadratically with a child's sessions, and a twenty-year session caused by a clock reset
    needs at most two rows.
    """
    intervals = sessions.filter(
        "session_id IS NOT NULL AND child_id IS NOT NULL AND checked_out_at > checked_in_at"
    ).selectExpr(
        "child_id",
        "session_id",
        "branch_id",
        f"{_epoch_micros_sql('checked_in_at')} AS start",
        f"{_epoch_micros_sql('checked_out_at')} AS stop",
    )
    grid_level = f"ceil((length(bin(stop - start)) - {FINEST_GRID}) / {GRID_STEP})"
    with_grid = intervals.withColumn(
        "grid", expr(f"int({FINEST_GRID} + {GRID_STEP} * {grid_level})")
    )
    binned_intervals = with_grid.withColumn(
        "cell",
        expr("explode(sequence(shiftright(start, grid), shiftright(stop - 1, grid)))"),
    )
    grids = with_grid.groupBy("child_id").agg(expr("collect_set(grid) AS grids"))
    binned_starts = (
        join_lookup(intervals, grids, ["child_id"])
        .withColumn("grid", explode("grids"))
        .selectExpr(
            "child_id",
            "grid",
            "shiftright(start, grid) AS cell",
            "struct(session_id, branch_id, start, stop) AS later",
        )
    )
    pairs = join_lookup(
        binned_intervals, binned_starts, ["child_id", "grid", "cell"], "inner"
    ).filter(
        "later.start < stop"
        " AND (later.start > start OR (later.start = start AND later.session_id > session_id))"
    )
    return pairs.selectExpr(
        "child_id",
        "least(session_id, later.session_id) AS session_a",
        "greatest(session_id, later.session_id) AS session_b",
        "(least(stop, later.stop) - later.start) / 1000000 AS overlap_seconds",
        "branch_id = later.branch_id AS same_branch",
    )


def _epoch_micros_sql(column: str) -> str:
    since_epoch = f"{column} - TIMESTAMP_NTZ '1970-01-01 00:00:00'"
    return f"({since_epoch}) DIV INTERVAL '0.000001' SECOND"
