"""Production settings for the corpus jobs, shared by the named queries and the pipeline."""

import logging
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import in_fold
from tillroll.llm.mixing import Level, Mixture, mix_sources
from tillroll.llm.quality_filter import FeaturisedCorpus, QualityResult
from tillroll.llm.tokenizing import Tokenizer, read_ranks

_log = logging.getLogger(__name__)

# Folds held out from training, as (fold index, number of folds).
LANGUAGE_HOLDOUT = (1, 3)
QUALITY_HOLDOUT = (0, 5)

SHARDS = 24
SHARD_DIMENSIONS = ("lang", "source", "size")

# Curated sources by domain; all others count as web text. Sources in a group have equal weight.
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3", "src4"),
    "science": ("src5", "src6", "src7"),
    "news": ("src8", "src9"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "books": 0.25, "science": 0.15, "news": 0.1}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05
MAX_EPOCHS = 2

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# Lower Spark's 64 MB default, since a task and its Python worker hold several copies of a batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

# Output columns that summarise a tokenizer round trip.
TOKEN_DIGEST_EXPRS = (
    "doc_id",
    "octet_length(packed_ids) div 4 as n_tokens",
    "sha2(packed_ids, 256) as ids_sha256",
    "sha2(decoded, 256) as decoded_sha256",
)

# Spark redacts settings from its logs when the config key contains "secret".
PII_KEY_SETTING = "spark.tillroll.pii.secret"
_DEMO_PII_KEY = "a published key, for trials only"


def score_quality(docs: DataFrame, labels: DataFrame) -> QualityResult:
    """Score all documents with a ranker trained on the labels outside the held-out fold."""
    corpus = FeaturisedCorpus(docs)
    return corpus.rate(
        corpus.learn_from_labels(labels.filter(~in_fold(*QUALITY_HOLDOUT)))
    )


def build_training_mixture(docs: DataFrame) -> Mixture:
    """Rebalance by domain, then language, then source, with the corpus word count as the budget."""
    domain_cases = [
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    ]
    levels = [
        Level("domain", DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level("source"),
    ]
    with_domain = docs.withColumn("domain", F.coalesce(*domain_cases, F.lit("web")))
    return mix_sources(with_domain, levels, max_epochs=MAX_EPOCHS)


def load_tokenizer(spark: SparkSession, tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Also sets a small Arrow batch size on the session unless one is already configured.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return Tokenizer(spark, read_ranks(path))


def get_pii_key(spark: SparkSession) -> bytes:
    """Return the session's PII key, or log a warning and fall back to the public demo key."""
    if not (key := spark.conf.get(PII_KEY_SETTING, None)):
        _log.warning(
            "%s is not set, so surrogates can be traced by guessing.", PII_KEY_SETTING
        )
    return (key or _DEMO_PII_KEY).encode()
