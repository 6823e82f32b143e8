"""Corpus-wide PII pseudonymisation with one consistent surrogate per entity."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillroll.llm.corpus import pack_documents, unpack_documents
from tillroll.llm.pii.detection import find_mentions
from tillroll.llm.pii.surrogates import (
    ATTEMPTS_PER_ROUND,
    generate_surrogate,
    match_mention_format,
)
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize, materialize_with_metrics

_ENTITY_KEYS = ["kind", "value"]
_SPAN_FIELDS = {"start": pa.int32(), "stop": pa.int32(), "kind": pa.string()}
_SPANS_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))
_MENTIONS_TYPE = pa.list_(
    pa.struct(_SPAN_FIELDS | {"value": pa.string(), "gender": pa.string()})
)
_REWRITE_RESULT_TYPE = pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})


@dataclass(frozen=True)
class PseudonymisationResult:
    """Pseudonymised documents and the mapping from ``kind`` and ``value`` to ``surrogate``.

    ``mapping`` can reverse the replacement, so it is as sensitive as the original corpus.
    """

    documents: DataFrame
    mapping: DataFrame


def pseudonymise(docs: DataFrame, key: bytes) -> PseudonymisationResult:
    """Replace names, addresses, account numbers and credentials with surrogates seeded by ``key``.

    Surrogates preserve the original type, format, script and gender, and have valid check digits.
    All mentions of an entity get the same surrogate across documents and formatting variants.
    Surrogates never collide with each other or with an entity detected in the corpus. The output
    is deterministic for a given key and corpus; an entity's surrogate differs between corpora only
    if its first candidate has a collision.

    Every row is returned with ``pii_spans``: the ``start``, ``stop`` and ``kind`` of each surrogate
    in the new text, using zero-based character offsets. Texts without mentions, including null and
    empty texts, are unchanged. Duplicate rows are rewritten identically, and an empty corpus
    returns no rows.

    Only texts with mentions are materialized and shuffled, unredacted, in the scratch directory.
    The rest are read a second time and passed through.
    """
    if not key:
        raise ValueError("Surrogates need a key.")
    scanned = pack_documents(
        docs, _detect_mentions(F.make_valid_utf8("text")).alias("mentions")
    )
    docs_with_pii = materialize(
        scanned.where("size(mentions) > 0").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    mentions = docs_with_pii.select("row", F.inline("mentions"))
    entities = mentions.groupBy(*_ENTITY_KEYS).agg(
        F.coalesce(F.mode(F.nullif("gender", F.lit("")), True), F.lit("")).alias(
            "gender"
        ),
        F.count("*").alias("mentions"),
    )
    mapping = Lookup(
        _assign_surrogates(entities, key), *_ENTITY_KEYS, rows_per_key="mentions"
    )

    edit = F.struct("start", "stop", "kind", "surrogate")
    edits = (
        mapping.attach_by_shuffle(mentions)
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(edit)).alias("edits"))
    )
    rewritten = docs_with_pii.join(edits, "row").select(
        "document",
        _rewrite_text(F.make_valid_utf8("document.text"), F.col("edits")).alias("new"),
    )
    changed = unpack_documents(
        rewritten, text=F.col("new.text"), pii_spans=F.col("new.spans")
    )
    empty_spans = F.array().cast(from_arrow_type(_SPANS_TYPE))
    unchanged = unpack_documents(
        scanned.where("size(mentions) = 0"), pii_spans=empty_spans
    )
    return PseudonymisationResult(changed.union(unchanged), mapping.table)


def _assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Assign a unique surrogate to each entity, trying a few candidates per round.

    Candidates that match a real value or an assigned surrogate are excluded. Each remaining
    candidate goes to the entity that generated it at the lowest attempt number. An entity keeps
    its earliest successful candidate, or is retried in the next round if it has none.
    """
    pending, metrics = materialize_with_metrics(entities, entities=F.count("*"))
    reserved = pending.selectExpr("kind", "value as surrogate")
    assigned = pending.selectExpr(
        *_ENTITY_KEYS, "mentions", "value as surrogate"
    ).limit(0)
    pending_count = metrics["entities"]
    first_attempt = 0
    while pending_count:
        candidates = F.posexplode_outer(_generate_candidates(key, first_attempt))
        newly_assigned, metrics = materialize_with_metrics(
            pending.select("*", candidates.alias("attempt", "surrogate"))
            .groupBy("kind", "surrogate")
            .agg(F.min(F.struct("attempt", "value", "mentions")).alias("claim"))
            .join(reserved, ["kind", "surrogate"], "left_anti")
            .groupBy("kind", "claim.value", "claim.mentions")
            .agg(F.min_by("surrogate", "claim.attempt").alias("surrogate")),
            entities=F.count("*"),
        )
        assigned = assigned.unionByName(newly_assigned)
        reserved = reserved.unionByName(newly_assigned.select("kind", "surrogate"))
        pending_count -= metrics["entities"]
        first_attempt += ATTEMPTS_PER_ROUND
        if pending_count:
            pending = materialize(
                pending.join(newly_assigned, _ENTITY_KEYS, "left_anti")
            )
    return assigned


def _detect_mentions(text: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_MENTIONS_TYPE))
    def mentions_udf(texts: pa.Array) -> pa.Array:
        return pa.array(find_mentions(texts), _MENTIONS_TYPE)

    # Mark as nondeterministic so a filter on the result does not evaluate the UDF a second time.
    return mentions_udf.asNondeterministic()(text)


def _generate_candidates(key: bytes, first_attempt: int) -> Column:
    attempts = range(first_attempt, first_attempt + ATTEMPTS_PER_ROUND)

    @F.arrow_udf("array<string>")
    def candidates_udf(
        kinds: pa.Array, values: pa.Array, genders: pa.Array
    ) -> pa.Array:
        entities = zip(kinds.to_pylist(), values.to_pylist(), genders.to_pylist())
        candidates = [
            [generate_surrogate(key, *entity, attempt) for attempt in attempts]
            for entity in entities
        ]
        return pa.array(candidates, pa.list_(pa.string()))

    return candidates_udf("kind", "value", "gender")


def _rewrite_text(text: Column, edits: Column) -> Column:
    @F.arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def rewrite_udf(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
        rows = zip(texts, edit_lists)
        return pa.array(
            [_apply_edits(text.as_py(), row_edits.as_py()) for text, row_edits in rows],
            _REWRITE_RESULT_TYPE,
        )

    return rewrite_udf(text, edits)


def _apply_edits(text: str, edits: list[dict]) -> tuple[str, list[tuple]]:
    parts, spans, cursor, offset = [], [], 0, 0
    for start, stop, kind, surrogate in map(dict.values, edits):
        replacement = match_mention_format(text[start:stop], kind, surrogate)
        parts += [text[cursor:start], replacement]
        spans.append((start + offset, start + offset + len(replacement), kind))
        cursor = stop
        offset = offset + len(replacement) - (stop - start)
    return "".join([*parts, text[cursor:]]), spans
