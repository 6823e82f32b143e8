"""From raw documents to training tokens: filter, clean, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the
last preserve the input schema. See each stage's operator for how it handles nulls, empty texts,
duplicate rows and an empty corpus.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import recipe
from tillroll.llm.corpus import apply_preserving_columns, read_corpus_table
from tillroll.llm.line_dedup import drop_recurring_lines
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.session import build_session
from tillroll.sources.parquet import write_flat
from tillroll.workspace import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null and blank texts, and those rejected by a ranker trained on the labels table."""
    return recipe.score_quality(docs, read_corpus_table(spark, sf_dir, "labels")).kept()


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep recurring lines only in their first document, so one of each near duplicate survives."""
    return apply_preserving_columns(
        docs, lambda df: drop_recurring_lines(df, keep_first=True).documents
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts left empty form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target weights, dropping texts with no words."""
    return apply_preserving_columns(
        docs, lambda df: recipe.build_training_mixture(df).documents
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``packed_ids``, with digests of the token IDs and the decoded text."""
    return (
        recipe.load_tokenizer(spark)
        .round_trip(docs)
        .selectExpr(*recipe.TOKEN_DIGEST_EXPRS, "packed_ids")
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", keep_one_of_each),
    ("source_mixing", mix_to_weights),
    ("bpe_round_trip", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the Parquet table to write, in place of an earlier one"
    )
    args = parser.parse_args()
    write_flat(run_pipeline(build_session(), args.data_dir), args.output)
