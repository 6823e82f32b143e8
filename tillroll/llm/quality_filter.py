"""Score text quality with a pairwise ranking model and filter at a score quantile."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bradley_terry import Ranker, fit_ranker
from tillroll.llm.corpus import pack_documents, text_key, unpack_documents
from tillroll.llm.sampling import hash_sample_prefilter
from tillroll.llm.text_features import FEATURES, text_features
from tillroll.operators.joins import Lookup
from tillroll.operators.ordered import apply_range_partitioned_window
from tillroll.workspace import materialize, materialize_with_metrics

# Minimum passing score. A text exactly at the cutoff gets this score.
QUALITY_THRESHOLD = 0.3

_NEUTRAL_RANKER = Ranker((0.0,) * len(FEATURES), slope=1.0, neutral_merit=-math.inf)


@dataclass(frozen=True)
class QualityResult:
    """Per-document ``doc_id``, ``merit``, ``score`` and ``passed``, plus the passing rows."""

    scores: DataFrame
    _docs: DataFrame

    def kept(self) -> DataFrame:
        """Return the input rows that passed the filter, unchanged."""
        join_keys = ["doc_id", "text_key"]
        failed = self.scores.filter("not passed").groupBy(*join_keys).count()
        joined = Lookup(failed, *join_keys, rows_per_key="count").attach(
            pack_documents(self._docs, "doc_id", text_key()), "left"
        )
        return unpack_documents(joined.filter("count is null"))


class FeaturisedCorpus:
    """A corpus with text features computed once and reused for training and scoring.

    Scores depend only on the text. Null or blank texts have no features: they are excluded from
    training, score 0 and fail. Duplicate rows get the same result, and an empty corpus returns no
    rows.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        self._features = materialize(
            docs.select("doc_id", text_key(), text_features("text").alias("features"))
        )

    def learn_from_labels(
        self,
        labels: DataFrame,
        max_pairs: int = 20_000,
        ridge: float = 1e-4,
        seed: int = 0,
    ) -> Ranker:
        """Fit a ranker on ``doc_id`` and ``quality`` labels, preferring label 1 to label 0.

        Training uses ``max_pairs`` seeded pairs, built from a sample of at most that many distinct
        texts per class. Other labels, including null, are ignored. If either class is missing, the
        returned ranker scores all texts equally.
        """
        valid_labels = (
            labels.select("doc_id", "quality").filter("quality in (0, 1)").distinct()
        )
        labelled, metrics = materialize_with_metrics(
            self._with_text().join(valid_labels, "doc_id").drop("doc_id").distinct(),
            good=F.count_if(F.col("quality") == 1),
            poor=F.count_if(F.col("quality") == 0),
        )
        good_count = metrics["good"]
        poor_count = metrics["poor"]
        if not (good_count and poor_count):
            return _NEUTRAL_RANKER
        rng = np.random.default_rng(seed)

        def sample_class(label: int, row_count: int) -> np.ndarray:
            sampled = _sample_by_hash(
                labelled.filter(F.col("quality") == label), row_count, max_pairs, seed
            )
            features = np.array([row.features for row in sampled.collect()])
            return features[rng.permutation(max_pairs) % len(features)]

        return fit_ranker(
            sample_class(1, good_count),
            sample_class(0, poor_count),
            poor_count / (good_count + poor_count),
            ridge,
        )

    def learn_from_preferences(
        self,
        pairs: DataFrame,
        max_pairs: int = 20_000,
        ridge: float = 1e-4,
        seed: int = 0,
    ) -> Ranker:
        """Fit a ranker on a seeded sample of up to ``max_pairs`` ``(winner_id, loser_id)`` pairs.

        Pairs that reference an unknown document are ignored. Preferences do not indicate what
        fraction of a corpus is low quality, so pass an explicit ``reject_share`` to :meth:`rate`.
        """
        distinct_pairs, metrics = materialize_with_metrics(
            pairs.select("winner_id", "loser_id").distinct(), pairs=F.count("*")
        )
        sampled = _sample_by_hash(distinct_pairs, metrics["pairs"], max_pairs, seed)
        for side in ("winner", "loser"):
            features = self._with_text().select("doc_id", "features").distinct()
            sampled = features.toDF(f"{side}_id", side).join(sampled, f"{side}_id")
        feature_pairs = (
            sampled.select("winner", "loser")
            .orderBy("winner", "loser")
            .limit(max_pairs)
        )
        feature_matrices = [np.array(side) for side in zip(*feature_pairs.collect())]
        return (
            fit_ranker(*feature_matrices, 0.5, ridge)
            if feature_matrices
            else _NEUTRAL_RANKER
        )

    def rate(self, ranker: Ranker, reject_share: float | None = None) -> QualityResult:
        """Score the corpus and reject texts below the exact ``reject_share`` quantile of ``merit``.

        ``reject_share`` defaults to the ranker's estimate of the low-quality fraction, so a clean
        corpus loses very few rows. Texts tied on ``merit`` pass or fail together, according to
        which side of the quantile most of them fall on. ``score`` increases with ``merit`` from 0
        to 1 and equals ``QUALITY_THRESHOLD`` at the cutoff.
        """
        if not 0 <= (reject_share or 0) <= 1:
            raise ValueError("The share to reject must be from 0 to 1.")
        merit = F.col("merit")
        # Count probabilities below 0.25 as 0 and above 0.75 as 1, interpolating linearly between.
        poor_probability = _sigmoid(ranker.slope * (ranker.neutral_merit - merit))
        poor_weight = F.least(
            F.greatest(2 * poor_probability - 0.5, F.lit(0)), F.lit(1)
        )
        raw_scores, metrics = materialize_with_metrics(
            self._features.withColumn("merit", ranker.merit(F.col("features"))).drop(
                "features"
            ),
            texts=F.count(merit),
            poor=F.sum(poor_weight.cast("decimal(20, 9)")).cast("double"),
        )
        reject_count = (
            metrics["poor"] if reject_share is None else reject_share * metrics["texts"]
        )
        cutoff = _find_score_cutoff(raw_scores, reject_count or 0)
        score = _sigmoid(
            ranker.slope * (merit - cutoff)
            + math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
        )
        scores = raw_scores.withColumn("score", F.coalesce(score, F.lit(0.0)))
        return QualityResult(
            scores.withColumn("passed", F.col("score") >= QUALITY_THRESHOLD), self._docs
        )

    def _with_text(self) -> DataFrame:
        return self._features.filter("features is not null")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _sample_by_hash(df: DataFrame, row_count: int, limit: int, seed: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest hashes, in hash order. Expects distinct rows."""
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    return (
        df.filter(hash_sample_prefilter(row_hash, limit, row_count))
        .orderBy(row_hash)
        .limit(limit)
    )


def _find_score_cutoff(raw_scores: DataFrame, reject_count: float) -> float:
    """Return the ``merit`` midpoint between the lowest ``reject_count`` texts and the rest."""
    counts = raw_scores.filter("merit is not null").groupBy("merit").count()
    is_below = F.col("through") - F.col("count") / 2 < reject_count
    max_below, min_above = (
        apply_range_partitioned_window(
            counts, [], ["merit"], running={"through": "count"}
        )
        .agg(
            F.max(F.when(is_below, F.col("merit"))),
            F.min(F.when(~is_below, F.col("merit"))),
        )
        .first()
    )
    if max_below is None:
        return (min_above or 0.0) - 1
    return max_below + 1 if min_above is None else (max_below + min_above) / 2
