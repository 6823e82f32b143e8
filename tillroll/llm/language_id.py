"""Nearest-centroid language identification using multiple TF-IDF centroids per language."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.ngram_vectors import NgramCounter, cluster_centroids
from tillroll.llm.sampling import hash_sample_prefilter
from tillroll.llm.texts import iter_texts
from tillroll.operators.joins import Lookup
from tillroll.operators.ordered import top_n_per_group

UNDETERMINED = "und"

# The centroids are broadcast to every executor. With the defaults this allows 256 languages.
MAX_MODEL_BYTES = 256 << 20

_LETTER = regex.compile(r"\p{L}")
_MATCH_TYPE = pa.struct(
    {
        "nearest_lang": pa.string(),
        "similarity": pa.float64(),
        "size_class": pa.int32(),
        "rejected": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Model fitted by :func:`fit_languages`. Column i of ``centroids`` maps to ``languages[i]``.

    Short texts are far from every centroid, so ``radii`` holds a maximum cosine distance per
    language and size class. A text's size class is the bit length of its distinct n-gram count.
    """

    longest_ngram: int
    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: Mapping[str, np.ndarray] = field(default_factory=dict)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict the language of each document, using only its full text.

        ``nearest_lang`` is the language of the closest centroid and ``similarity`` is its cosine
        similarity. Ties go to the language that sorts first. Texts outside that language's radius
        are ``rejected`` and get ``und`` as their ``detected_lang``. If a text is null or has no
        letters, or the model is empty, ``nearest_lang`` is ``und`` with similarity 0. Duplicate
        rows are preserved, and an empty corpus returns no rows.
        """
        matched = docs.select("doc_id", self._match(docs.sparkSession).alias("match"))
        detected_lang = F.when(F.col("rejected"), UNDETERMINED).otherwise(
            F.col("nearest_lang")
        )
        return matched.select("doc_id", "match.*").withColumn(
            "detected_lang", detected_lang
        )

    def _match(self, spark: SparkSession) -> Column:
        broadcast_arrays = spark.sparkContext.broadcast((self.idf, self.centroids))
        longest_ngram = self.longest_ngram
        languages = self.languages
        radii = self.radii

        @F.arrow_udf(
            "nearest_lang string, similarity double, size_class int, rejected boolean"
        )
        def nearest_centroid(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            idf, centroids = broadcast_arrays.value
            counter = NgramCounter(longest_ngram, len(idf).bit_length() - 1)

            def classify_text(text: str) -> tuple:
                if not (languages and _LETTER.search(text)):
                    return UNDETERMINED, 0.0, 0, True
                vector = counter.vector(text, idf)
                cosines = vector.cosines(centroids)
                language = languages[cosines.argmax()]
                similarity = min(float(cosines.max()), 1.0)
                size_class = len(vector.buckets).bit_length()
                is_rejected = (
                    language in radii and 1 - similarity > radii[language][size_class]
                )
                return language, similarity, size_class, bool(is_rejected)

            for texts in batches:
                yield pa.array(
                    [classify_text(text) for text in iter_texts(texts)], _MATCH_TYPE
                )

        return nearest_centroid("text")


def fit_languages(
    labelled_docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    longest_ngram: int = 4,
    bucket_bits: int = 16,
    min_similarity_ratio: float = 0.5,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    Document frequencies and radii are computed over all remaining rows. Each language's centroids
    are fitted on a seeded sample of at most ``sample_per_language`` distinct texts. The model
    rejects a text whose similarity is below ``min_similarity_ratio`` times the mean for its
    language and size class.
    """
    examples = labelled_docs.select(F.col("lang").cast("string"), "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER.pattern)
    )
    idf = _compute_idf(examples, longest_ngram, bucket_bits)
    sample, language_count = _sample_per_language(examples, sample_per_language, seed)
    if language_count * centroids_per_language * idf.nbytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"{language_count} languages need fewer centroids or bucket bits."
        )

    def fit_centroids(group: pa.Table) -> pa.Table:
        counter = NgramCounter(longest_ngram, bucket_bits)
        vectors = [counter.vector(text, idf) for text in iter_texts(group["text"])]
        sorted_vectors = [vectors[row] for row in np.argsort(group["draw"].to_numpy())]
        group_centroids = cluster_centroids(
            sorted_vectors, centroids_per_language, len(idf)
        )
        return pa.table(
            {"lang": group["lang"][:1], "centroids": [group_centroids.T.tobytes()]}
        )

    clustered = sample.groupBy("lang").applyInArrow(
        fit_centroids, "lang string, centroids binary"
    )
    languages = []
    centroids = [np.empty((0, len(idf)), np.float32)]
    for language, centroid_bytes in sorted(clustered.collect()):
        centroids.append(
            np.frombuffer(centroid_bytes, np.float32).reshape(-1, len(idf))
        )
        languages += [language] * len(centroids[-1])
    model = LanguageModel(longest_ngram, idf, languages, np.vstack(centroids).T.copy())
    return replace(model, radii=_compute_radii(model, examples, min_similarity_ratio))


def _compute_idf(
    examples: DataFrame, longest_ngram: int, bucket_bits: int
) -> np.ndarray:
    """Compute the smoothed IDF of each bucket.

    Each partition emits its document frequencies once, with its row count in an extra bucket.
    """
    num_buckets = 1 << bucket_bits

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = NgramCounter(longest_ngram, bucket_bits)
        doc_freq = np.zeros(num_buckets + 1, np.int64)
        for batch in batches:
            doc_freq[num_buckets] += batch.num_rows
            for text in iter_texts(batch["text"]):
                doc_freq[np.flatnonzero(counter.counts(text) > 0)] += 1
        nonzero_buckets = np.flatnonzero(doc_freq)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "documents": doc_freq[nonzero_buckets]}
        )

    totals = (
        examples.select("text")
        .mapInArrow(count_partition, "bucket bigint, documents bigint")
        .groupBy("bucket")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(num_buckets + 1)
    doc_freq[totals["bucket"].to_numpy()] = totals["documents"].to_numpy()
    return (
        1 + np.log((1 + doc_freq[num_buckets]) / (1 + doc_freq[:num_buckets]))
    ).astype(np.float32)


def _sample_per_language(
    examples: DataFrame, sample_size: int, seed: int
) -> tuple[DataFrame, int]:
    """Return the distinct texts with the lowest hashes per language, and the language count."""
    hashed = examples.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    text_counts = Lookup(
        hashed.groupBy("lang").agg(F.count_distinct("draw").alias("texts")), "lang"
    )
    is_candidate = hash_sample_prefilter(F.col("draw"), sample_size, F.col("texts"))
    candidates = text_counts.attach(hashed).filter(is_candidate).distinct()
    return (
        top_n_per_group(candidates, ["lang"], ["draw"], sample_size),
        text_counts.row_count,
    )


def _compute_radii(
    model: LanguageModel, examples: DataFrame, min_similarity_ratio: float
) -> dict[str, np.ndarray]:
    """Compute rejection radii per language and size class from correctly classified examples."""
    similarity_if_correct = F.when(
        F.col("match.nearest_lang") == F.col("lang"), F.col("match.similarity")
    )
    mean_similarities = (
        examples.select("lang", model._match(examples.sparkSession).alias("match"))
        .groupBy("lang", "match.size_class")
        .agg(
            F.avg(similarity_if_correct.cast("decimal(10, 9)"))
            .cast("double")
            .alias("similarity")
        )
        .filter("similarity is not null")
    )
    curves: dict[str, list[tuple]] = {}
    for language, size_class, similarity in sorted(mean_similarities.collect()):
        curves.setdefault(language, [(0, 0.0)]).append((size_class, similarity))
    size_classes = range(len(model.idf).bit_length() + 1)
    return {
        language: 1 - min_similarity_ratio * np.interp(size_classes, *zip(*curve))
        for language, curve in curves.items()
    }
