"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Callable, Sequence
from copy import copy

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import quote_name
from tillroll.settings import BROADCAST_BYTES, ROWS_PER_SALT
from tillroll.workspace import materialize_with_metrics

# Only the most frequent keys are salted. Any other key has under 1/10,000 of the rows and is
# shuffled normally.
_MAX_SALTED_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join on shared key columns using null-safe equality."""
    aliases = {key: f"_Right{key}" for key in keys}
    condition = " and ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    joined_df = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined_df.drop(*aliases.values())


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_nulls: bool = False,
    rows_per_key: str | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each skewed key in proportion to its row count.

    ``df`` is counted by key first, unless ``rows_per_key`` provides that count as an expression
    over ``lookup_df``. In that case, keys missing from ``lookup_df`` are assumed not to be skewed.

    The salt is derived from a row's position in its partition, so identical rows are distributed
    too. Partitions are first sorted by row hash to keep salts deterministic across task retries.
    """

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            null_safe_join(left, right, on, how)
            if match_nulls
            else left.join(right, on, how)
        )

    key_hash = F.xxhash64(*keys)
    if rows_per_key:
        key_counts_df = lookup_df.select(
            key_hash.alias("_KeyHash"), F.expr(rows_per_key).alias("count")
        )
    else:
        key_counts_df = df.groupBy(key_hash.alias("_KeyHash")).count()
    num_salts = F.ceil(F.col("count") / ROWS_PER_SALT.value(df.sparkSession))
    skewed_keys_df, metrics = materialize_with_metrics(
        key_counts_df.select("_KeyHash", num_salts.alias("_Salts"))
        .filter("_Salts > 1")
        .orderBy(F.desc("_Salts"), "_KeyHash")
        .limit(_MAX_SALTED_KEYS),
        keys=F.count("*"),
    )
    if not metrics["keys"]:
        return join(df, lookup_df, list(keys))

    def add_salt(input_df: DataFrame, salt_sql: str) -> DataFrame:
        joined_df = input_df.withColumn("_KeyHash", key_hash).join(
            F.broadcast(skewed_keys_df), "_KeyHash", "left"
        )
        return joined_df.withColumn("_Salt", F.expr(salt_sql)).drop(
            "_KeyHash", "_Salts"
        )

    sorted_df = df.sortWithinPartitions(F.xxhash64(*map(quote_name, df.columns)))
    numbered_df = sorted_df.withColumn("_Place", F.monotonically_increasing_id())
    salted_df = add_salt(numbered_df, "pmod(xxhash64(_Place), nvl(_Salts, 1))").drop(
        "_Place"
    )
    replicated_lookup_df = add_salt(
        lookup_df, "explode(sequence(0L, nvl(_Salts, 1) - 1))"
    )
    return join(salted_df, replicated_lookup_df, [*keys, "_Salt"]).drop("_Salt")


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate estimating in-memory size: 8 bytes per field plus variable-length data."""
    size_exprs = [f"{8 * (len(df.columns) + 2)}L"]
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"nvl(octet_length({name}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"4L * nvl(octet_length(to_json({name})), 0)")
    return F.expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


class Lookup:
    """A lookup table with unique keys, materialized and sized once to pick a safe join strategy.

    It is broadcast if its measured size is within ``spark.tillroll.broadcastBytes``. Otherwise it
    is shuffled, using :func:`salted_join` if keys may be skewed. Joins are null-safe. Additional
    aggregates passed as ``measures`` are computed in the same pass and stored in ``measured``.

    If ``lookup_df`` already has the number of rows that will join to each key, pass that
    expression as ``rows_per_key`` so that a shuffle join can skip counting them.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        *keys: str,
        rows_per_key: str | None = None,
        **measures: Column,
    ):
        spark = lookup_df.sparkSession
        self.keys = keys
        self._rows_per_key = rows_per_key
        max_rows_per_key = F.expr(f"nvl(max({rows_per_key or 0}), 0)")
        self.table, self.measured = materialize_with_metrics(
            lookup_df,
            rows=F.count("*"),
            bytes=_estimate_total_bytes(lookup_df),
            heaviest=max_rows_per_key,
            **measures,
        )
        self.row_count: int = self.measured["rows"]
        self.is_small: bool = self.measured["bytes"] <= BROADCAST_BYTES.value(spark)
        self.may_be_skewed: bool = rows_per_key is None or self.measured[
            "heaviest"
        ] > ROWS_PER_SALT.value(spark)

    def keyed_by(self, *keys: str) -> "Lookup":
        """Return a copy with different join keys, which must also be unique."""
        lookup = copy(self)
        lookup.keys = keys
        return lookup

    def extended(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Return a copy with a few small derived columns, computed once per key."""
        lookup = copy(self)
        lookup.table = transform(self.table)
        return lookup

    def attach(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table, broadcasting the table if it is small enough."""
        if self.is_small:
            return null_safe_join(df, F.broadcast(self.table), self.keys, how)
        return self.attach_by_shuffle(df, how)

    def attach_by_shuffle(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join like :meth:`attach`, for a lookup table that should not be broadcast."""
        if self.may_be_skewed:
            return salted_join(df, self.table, self.keys, how, True, self._rows_per_key)
        return null_safe_join(df, self.table, self.keys, how)
