"""Ranking, running sums and lag/lead over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import null_safe_join
from tillroll.workspace import materialize_with_metrics

SortOrder = Sequence[str | Column]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``Position``.

    Spark applies the limit in every task before the shuffle, so very large groups stay cheap.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("Position", row_number).filter(f"Position <= {int(n)}")


def first_per_group(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per group, limiting before the shuffle too. Null keys form one group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_Copy", row_number).filter("_Copy = 1").drop("_Copy")


def apply_range_partitioned_window(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    *,
    number: str | None = None,
    running: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply window functions without requiring a whole group to fit in one task.

    ``number`` names a 1-based row number column. ``running``, ``previous`` and ``following`` map
    output columns to source columns for running sums, lag and lead. Running sums treat null as
    zero. If ``keys`` is empty, the table is one group. ``order`` should have no ties.

    Rows are range-partitioned by (keys, order) and each partition is processed independently. At
    most two groups per partition cross a boundary, so the carryover table has at most two rows
    per partition and is broadcast.
    """
    sum_inputs = {name: f"nvl({source}, 0)" for name, source in (running or {}).items()}
    if number:
        sum_inputs[number] = "1L"
    previous, following = dict(previous or {}), dict(following or {})

    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_Range", F.spark_partition_id()
    )
    local_window = Window.partitionBy("_Range", *keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_columns = {
        "_IsFirst": F.row_number().over(local_window) == 1,
        "_IsLast": F.lead("_Range").over(local_window).isNull(),
        **{
            name: F.expr(f"sum({term})").over(running_window)
            for name, term in sum_inputs.items()
        },
        **{name: F.lag(source).over(local_window) for name, source in previous.items()},
        **{
            name: F.lead(source).over(local_window)
            for name, source in following.items()
        },
    }
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    windowed_df, metrics = materialize_with_metrics(
        partitioned_df.repartitionById(num_partitions, "_Range").withColumns(
            local_columns
        ),
        is_cut=F.expr("min(_Range) < max(_Range)"),
    )
    if not metrics["is_cut"]:
        return windowed_df.drop("_Range", "_IsFirst", "_IsLast")

    carryover_df = _compute_range_carryover(
        windowed_df, keys, list(sum_inputs), previous, following
    )
    adjusted_exprs = {
        **{name: f"{name} + nvl(_Carried{name}, 0)" for name in sum_inputs},
        **{name: f"if(_IsFirst, _Carried{name}, {name})" for name in previous},
        **{name: f"if(_IsLast, _Carried{name}, {name})" for name in following},
    }
    joined_df = null_safe_join(
        windowed_df, F.broadcast(carryover_df), ["_Range", *keys], "left"
    )
    return joined_df.select(
        *df.columns, *(F.expr(sql).alias(name) for name, sql in adjusted_exprs.items())
    )


def _compute_range_carryover(
    windowed_df: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    previous: Mapping[str, str],
    following: Mapping[str, str],
) -> DataFrame:
    """Compute per-partition sum offsets and lag/lead values for groups that span partitions."""
    boundary_exprs = {
        **{name: f"max_by({name}, _IsLast)" for name in sum_columns},
        **{name: f"max_by({source}, _IsLast)" for name, source in previous.items()},
        **{name: f"max_by({source}, _IsFirst)" for name, source in following.items()},
    }
    boundaries_df = (
        windowed_df.filter("_IsFirst or _IsLast")
        .repartition(*keys or [1])
        .groupBy("_Range", *keys)
        .agg(*(F.expr(sql).alias(name) for name, sql in boundary_exprs.items()))
    )
    group_window = Window.partitionBy(*keys).orderBy("_Range")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    carryover_columns = {
        **{name: F.sum(name).over(preceding_window) for name in sum_columns},
        **{name: F.lag(name).over(group_window) for name in previous},
        **{name: F.lead(name).over(group_window) for name in following},
    }
    adjacent_range = F.coalesce(
        F.lag("_Range").over(group_window), F.lead("_Range").over(group_window)
    )
    return (
        boundaries_df.select(
            "_Range",
            *keys,
            adjacent_range.alias("_Neighbour"),
            *(
                value.alias(f"_Carried{name}")
                for name, value in carryover_columns.items()
            ),
        )
        .filter("_Neighbour is not null")
        .drop("_Neighbour")
    )
