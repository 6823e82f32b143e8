"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import recipe
from tillroll.llm.corpus import in_fold, read_corpus_table
from tillroll.llm.exact_dedup import find_exact_duplicates
from tillroll.llm.language_id import fit_languages
from tillroll.llm.line_dedup import drop_recurring_lines
from tillroll.llm.pii.replacement import pseudonymise
from tillroll.llm.sharding import assign_shards
from tillroll.llm.simhash import find_near_duplicates
from tillroll.llm.vector_search import find_nearest_neighbours, quantize


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every 100th embedding's top 10 neighbours by inner product, quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training mixture, with one row for each epoch in which a document is sampled."""
    return recipe.build_training_mixture(
        read_corpus_table(spark, data_dir, "documents")
    ).documents


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the corpus from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(*recipe.LANGUAGE_HOLDOUT)
    predictions = fit_languages(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_lang").alias("lang_pred"),
        F.col("similarity").alias("score"),
        "rejected",
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII and credentials in each document with surrogates."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pseudonymised = pseudonymise(docs, recipe.get_pii_key(spark)).documents
    return pseudonymised.withColumn("n_replaced", F.size("pii_spans"))


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 row-balanced shards, clustered by language, source and size."""
    doc_metadata = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "nvl(octet_length(text), 0) + 8L as size",
        "crc32(nvl(text, '')) as text_crc32",
    )
    sharded = assign_shards(
        doc_metadata,
        recipe.SHARD_DIMENSIONS,
        recipe.SHARDS,
        tie_break=["text_crc32", "doc_id"],
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
        "curve_index",
        "lang",
        "source",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component at Hamming distance <= 2."""
    components = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, choosing the largest id as the one to keep."""
    return find_exact_duplicates(
        read_corpus_table(spark, data_dir, "documents"), keep=F.max
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in three or more texts."""
    return drop_recurring_lines(
        read_corpus_table(spark, data_dir, "documents")
    ).documents


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return (
        recipe.load_tokenizer(spark)
        .round_trip(docs)
        .selectExpr(*recipe.TOKEN_DIGEST_EXPRS)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return recipe.score_quality(docs, labels).scores.select(
        "doc_id",
        in_fold(*recipe.QUALITY_HOLDOUT).alias("held_out"),
        "score",
        F.col("passed").cast("int").alias("predicted"),
        "merit",
    )
