"""Exact deduplication that avoids skew when one text makes up much of the corpus."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.corpus import drop_duplicate_members
from tillroll.workspace import materialize

# Only the most frequent digests are salted. Any other digest covers under 1/100,000 of the rows.
_SALTED_DIGESTS = 100_000


def find_exact_duplicates(
    docs: DataFrame,
    keep: Callable[[str], Column] = F.max,
    content: Column | None = None,
    digest: Callable[[Column], Column] = F.xxhash64,
    unsalted_copies: int = 64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    Documents are duplicates when their ``content`` (the raw text by default) is identical. Null is
    treated as empty. The ``keep`` aggregate, ``F.max`` or ``F.min``, selects the id to retain; a
    null id is retained only if the group has no other. Repeated rows are each counted and
    returned, with the same result. An empty corpus returns no rows.

    Duplicates are aggregated in three stages: per task, per salt of their digest, and across a
    digest's salts. Every stage groups by the full content, so ``digest`` only affects partitioning
    and a hash collision cannot merge different texts. A digest with n rows gets
    ``sqrt(n / unsalted_copies)`` salts, so both the rows per salt and the partial results per
    digest are O(sqrt(n)). A text is shuffled once, and again only as a salt's representative.
    """
    content = _dedup_content(content)
    hashed = docs.select(
        "doc_id", content.alias("content"), digest(content).alias("digest")
    )
    salt_counts = materialize(
        hashed.groupBy("digest")
        .agg(F.ceil(F.sqrt(F.count("*") / unsalted_copies)).alias("salts"))
        .filter("salts > 1")
        .orderBy(F.desc("salts"), "digest")
        .limit(_SALTED_DIGESTS)
    )

    # Duplicates within a task share a salt, so map-side aggregation shuffles their text only once.
    partial_groups = materialize(
        hashed.join(F.broadcast(salt_counts), "digest", "left")
        .withColumn("salt", F.spark_partition_id() % F.col("salts"))
        .groupBy("digest", "salt", "content")
        .agg(
            keep("doc_id").alias("keep_id"),
            F.collect_list(F.struct("doc_id")).alias("members"),
        )
        .withColumns(
            {
                "winner": F.monotonically_increasing_id(),
                "group_size": F.size("members").cast("bigint"),
                "text_sha256": F.sha2("content", 256),
                "content": F.when(F.col("salt").isNotNull(), F.col("content")),
            }
        )
    )

    salted = partial_groups.filter("salt is not null")
    merged_stats = (
        salted.groupBy("digest", "content")
        .agg(
            keep("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            F.collect_list("winner").alias("winners"),
        )
        .select(F.explode("winners").alias("winner"), "keep_id", "group_size")
    )
    result_cols = ["keep_id", "group_size", "text_sha256"]
    merged = salted.select("winner", "members", "text_sha256").join(
        merged_stats, "winner"
    )
    unsalted = partial_groups.filter("salt is null").select("members", *result_cols)
    return (
        unsalted.unionByName(merged.drop("winner"))
        .select(F.inline("members"), *result_cols)
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id as kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Callable[[str], Column] = F.max,
    content: Column | None = None,
) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, with all columns unchanged.

    Repeated rows are also deduplicated, and all null and empty texts form a single group.
    """
    members = find_exact_duplicates(docs, keep, content).filter("group_size > 1")
    return drop_duplicate_members(
        docs,
        F.sha2(_dedup_content(content), 256),
        members.selectExpr("doc_id", "text_sha256 as digest", "kept as is_keeper"),
    )


def _dedup_content(content: Column | None) -> Column:
    return F.coalesce(F.col("text") if content is None else content, F.lit(""))
