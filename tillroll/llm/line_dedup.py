"""Dropping lines whose template recurs across documents, in built-in functions only.

Lines are parsed the way logs are (He et al., "Drain", 2017): a tree of fixed depth routes a line
by its token count and then by its leading tokens, and lines are compared only within a leaf. Here
a leaf's templates follow from token counts, so they do not depend on the order of the lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.corpus import pack_documents, text_key, unpack_documents
from tillroll.operators.joins import Lookup
from tillroll.workspace import materialize

WILDCARD = "<*>"

# Tokens that are variable fields wherever they stand: numbers, dates, ids, addresses and links.
_VARIABLE_TOKEN_PATTERN = r"\d|.@.|://"

_LINES_IN_ONE_PART = 100

_LINE_KEYS = ["leaf", "line_key"]
_TOKEN_POSITION_KEYS = ["leaf", "position", "token"]


@dataclass(frozen=True)
class LineDedupResult:
    """The cleaned documents, and each recurring ``template`` with its ``texts`` and ``lines``."""

    documents: DataFrame
    templates: DataFrame


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    leading_tokens: int = 3,
    similarity: float = 0.7,
    keep_first: bool = False,
) -> LineDedupResult:
    """Remove every line whose template occurs in at least ``min_documents`` different texts.

    A line's template is the line with wildcards for its variable fields: tokens that look like
    numbers or addresses, and tokens that the other lines of its leaf do not share. Fields of the
    second kind may make up no more than ``1 - similarity`` of the tokens, and a word must remain.
    Otherwise the line stands only for itself, apart from its spacing.

    Identical texts count once, so exact copies and repeated rows do not erase each other, and
    neither does a line that recurs within one text. With ``keep_first``, a template stays in the
    text with the smallest id, so that a page with many near copies survives in one of them.

    Every row comes back, with its remaining lines in order and the number of ``lines_dropped``.
    Lines end at a line feed. Blank lines stay, a null text stays null, and a text that loses every
    line is empty. An empty corpus gives no rows.

    A first pass counts the lines of each leaf. Only lines of leaves that could hold a recurring
    template are stored and split into tokens, equal lines once.
    """
    if min_documents < 2 or leading_tokens < 0 or not 0 < similarity <= 1:
        raise ValueError(
            "Templates need two or more documents and a similarity above 0, up to 1."
        )
    lines = _route_lines_to_leaves(docs, leading_tokens)
    leaves = lines.groupBy("leaf").count().filter(F.col("count") >= min_documents)
    suspects = materialize(Lookup(leaves, "leaf", rows_per_key="count").attach(lines))

    spread = [F.count_distinct("text_key").alias("texts"), F.count("*").alias("lines")]
    variants = materialize(
        suspects.groupBy(*_LINE_KEYS, "count", "width", "line").agg(*spread)
    )
    template = F.coalesce("general", F.array_join(_tokens("line"), " "))
    parsed = materialize(
        variants.join(
            _generalise_lines(variants, min_documents, similarity), _LINE_KEYS, "left"
        ).select(
            *_LINE_KEYS,
            "lines",
            template.alias("template"),
            F.xxhash64(template).alias("template_key"),
        )
    )
    keys = Lookup(parsed.drop("template"), *_LINE_KEYS, rows_per_key="lines")
    uses = keys.attach(suspects).drop("lines")

    first_text = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_key"))["text_key"]
    recurring = Lookup(
        uses.groupBy("leaf", "template_key")
        .agg(*spread, first_text.alias("first_text"))
        .filter(F.col("texts") >= min_documents),
        "leaf",
        "template_key",
        rows_per_key="lines",
    )
    dropped = recurring.attach(uses)
    if keep_first:
        dropped = dropped.filter("text_key != first_text")
    wordings = parsed.select("leaf", "template_key", "template").distinct()
    return LineDedupResult(
        _remove_lines(docs, dropped),
        recurring.attach(wordings).select("template", "texts", "lines"),
    )


def _tokens(line: str) -> Column:
    return F.array_remove(F.split(line, r"\s+"), "")


def _mask_variable_token(token: Column) -> Column:
    return F.when(token.rlike(_VARIABLE_TOKEN_PATTERN), WILDCARD).otherwise(token)


def _route_lines_to_leaves(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Every line that is not blank, with the ``leaf`` that its path through the tree ends in."""
    leading = F.transform(F.slice("tokens", 1, leading_tokens), _mask_variable_token)
    return (
        docs.select("doc_id", text_key(), "text")
        .select(
            "doc_id",
            "text_key",
            F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
        )
        .filter(F.col("line").rlike(r"\S"))
        .withColumn("tokens", _tokens("line"))
        .withColumn("width", F.size("tokens"))
        .withColumn("leaf", F.xxhash64("width", leading))
        .withColumn("line_key", F.xxhash64("line"))
        .drop("tokens")
    )


def _generalise_lines(
    variants: DataFrame, min_documents: int, similarity: float
) -> DataFrame:
    """The template, as ``general``, of each line that is similar enough to others of its leaf.

    A token's support is the number of texts that have it at the same place in the same leaf. A
    line's ``level`` is the support that the share ``similarity`` of its tokens reaches. A token
    with at most half of that is a field, even if its value recurs, as a frequent user name does.

    Lines are shuffled, not their tokens. A leaf is dealt into parts, about as many as the root of
    its size. Each part counts its tokens in one task, and gets back the totals of those that recur.
    """
    parts = F.when(
        F.col("count") > _LINES_IN_ONE_PART, F.ceil(F.sqrt("count"))
    ).otherwise(1)
    lines = variants.select(
        *_LINE_KEYS, "width", "texts", "line", parts.alias("parts")
    ).withColumn("part", F.pmod("line_key", "parts"))

    def tokens_by_part(rows: DataFrame) -> DataFrame:
        each = F.posexplode_outer(_tokens("line")).alias("position", "token")
        tokens = rows.repartition("leaf", "part").select("*", each).drop("line")
        return tokens.withColumn("token", _mask_variable_token(F.col("token")))

    totals = (
        tokens_by_part(lines)
        .groupBy(*_TOKEN_POSITION_KEYS, "part", "parts")
        .agg(F.sum("texts").alias("texts"))
        .filter((F.col("parts") > 1) | (F.col("texts") >= min_documents))
        .groupBy(*_TOKEN_POSITION_KEYS)
        .agg(F.sum("texts").alias("total"), F.collect_set("part").alias("seen_in"))
        .filter(F.col("total") >= min_documents)
    )
    # A total travels as a line of one token, and is sorted in beside the tokens that it counts.
    replies = totals.selectExpr(
        "leaf",
        "explode(seen_in) as part",
        "token as line",
        "position as counted_at",
        "total",
    )
    shared = (
        tokens_by_part(lines.unionByName(replies, allowMissingColumns=True))
        .withColumn("position", F.nvl("counted_at", "position"))
        .withColumn(
            "support",
            F.max("total").over(Window.partitionBy(*_TOKEN_POSITION_KEYS, "part")),
        )
        .filter("support is not null and total is null")
    )
    return _build_templates(shared, similarity)


def _build_templates(shared_tokens: DataFrame, similarity: float) -> DataFrame:
    spelt_out = f"""array_join(transform(fixed, (own, at) ->
            repeat('{WILDCARD} ', own.position - nvl(get(fixed, at - 1).position, -1) - 1)
            || own.token), ' ')
        || repeat(' {WILDCARD}', width - try_element_at(fixed, -1).position - 1)"""
    needed = F.ceil(F.round(F.col("width") * similarity, 6)).cast("int")
    return (
        shared_tokens.groupBy(*_LINE_KEYS, "part", "width")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("position", "token", "support"))
            ).alias("shared")
        )
        .withColumn(
            "level", F.get(F.sort_array("shared.support", asc=False), needed - 1)
        )
        .withColumn("fixed", F.expr("filter(shared, own -> 2 * own.support > level)"))
        .withColumn(
            "has_word", F.exists("fixed", lambda own: own["token"].rlike(r"\p{L}"))
        )
        .select(
            *_LINE_KEYS, F.when(F.col("has_word"), F.expr(spelt_out)).alias("general")
        )
    )


def _remove_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    row_key = ["doc_id", "text_key"]
    cuts = dropped.groupBy(*row_key).agg(
        F.collect_set("line_no").alias("gone"), F.count("*").alias("uses")
    )
    remaining = "array_except(sequence(0, size(lines) - 1), gone)"
    joined = f"array_join(transform({remaining}, line_no -> lines[line_no]), '\\n')"
    rewritten = (
        Lookup(cuts, *row_key, rows_per_key="uses div size(gone)")
        .attach(pack_documents(docs, "doc_id", text_key()), "left")
        .withColumn(
            "lines", F.when(F.isnotnull("gone"), F.split("document.text", "\n"))
        )
        .withColumn("cleaned", F.expr(f"if(gone is null, document.text, {joined})"))
    )
    count = F.expr("nvl(array_size(gone), 0)")
    return unpack_documents(rewritten, text=F.col("cleaned"), lines_dropped=count)
