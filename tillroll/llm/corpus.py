"""Helpers for reading corpus tables and preserving document columns across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import files
from tillroll.functions.text import quote_name
from tillroll.operators.joins import Lookup
from tillroll.operators.ordered import first_per_group

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table with all of its columns."""
    return spark.read.parquet(files.child(data_dir, f"{name}.parquet"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the decimal ``doc_id`` maps to ``fold``; false for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def text_key() -> Column:
    """Return a hash of ``text`` to distinguish rows that share an id."""
    return F.xxhash64("text").alias("text_key")


def pack_documents(docs: DataFrame, *working_cols: str | Column) -> DataFrame:
    """Pack each row into a ``document`` struct to avoid name collisions with ``working_cols``."""
    return docs.select(F.struct("*").alias("document"), *working_cols)


def unpack_documents(packed: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``document`` struct into top-level columns, adding or replacing ``columns``.

    If ``text`` is replaced and the documents have an ``n_chars`` column, it is updated to match.
    """
    if "text" in columns and "n_chars" in packed.schema["document"].dataType.names:
        columns["n_chars"] = F.when(
            columns["text"].eqNullSafe(F.col("document.text")),
            F.col("document.n_chars"),
        ).otherwise(F.length(columns["text"]))
    document = F.col("document")
    for name, value in columns.items():
        document = document.withField(name, value)
    return packed.select(document.alias("document")).select("document.*")


def drop_duplicate_members(
    docs: DataFrame, row_digest: Column, members: DataFrame
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row per duplicate group.

    ``members`` identifies each row of a multi-row group by ``doc_id`` and ``digest`` (computed by
    ``row_digest``) and flags the rows to retain with ``is_keeper``. If several rows match a
    retained id and digest, only one of them is kept.
    """
    join_keys = ["doc_id", "digest"]
    duplicates = Lookup(
        members.groupBy(*join_keys, "is_keeper")
        .count()
        .filter("not is_keeper or count > 1"),
        *join_keys,
        rows_per_key="count",
        repeated_keepers=F.count_if("is_keeper"),
    )
    flagged = duplicates.attach(
        pack_documents(docs, "doc_id", row_digest.alias("digest")), "left"
    )
    deduped = flagged.filter("is_keeper is null")
    if duplicates.measured["repeated_keepers"]:
        deduped = deduped.unionByName(
            first_per_group(flagged.filter("is_keeper"), join_keys, ["doc_id"])
        )
    return unpack_documents(deduped)


def apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``operator`` and return its result with exactly the columns of ``docs``.

    Non-standard columns are packed into a struct so the operator's outputs cannot overwrite them.
    """
    extra_cols = [name for name in docs.columns if name not in DOCUMENT_COLUMNS]
    if not extra_cols:
        return operator(docs).select(*docs.columns)
    standard_cols = [name for name in docs.columns if name in DOCUMENT_COLUMNS]
    result = operator(
        docs.select(
            *standard_cols, F.struct(*map(quote_name, extra_cols)).alias("further")
        )
    )
    return result.select(*standard_cols, "further.*").select(
        *map(quote_name, docs.columns)
    )
