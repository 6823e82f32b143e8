"""Product co-occurrence analysis and item-based recommendations.

Co-occurrence counts are sparse: only pairs with a shared buyer are counted. A giant basket, such as
a walk-in account's, would still pair every product with every other, so its pairs are never
enumerated. Products with the same giant-basket buyers get identical counts from those baskets, so
the first few products of each such group represent the whole group.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillroll.models.vote_count import rank_top_products
from tillroll.operators.joins import Lookup
from tillroll.operators.ordered import (
    SortOrder,
    apply_range_partitioned_window,
    top_n_per_group,
)
from tillroll.workspace import materialize, materialize_with_metrics

# Baskets with more products than this are treated as giant. Does not affect results.
GIANT_BASKET = 512

# Added to a product's buyer count to down-weight rarely bought products.
_SHRINKAGE_BUYERS = 10

# Votes are fixed-point integers at this scale, so scores do not depend on summation order.
_VOTE_SCALE = 1 << 30

# Approximate number of purchases and distinct votes per task. These do not affect results.
_PURCHASES_PER_SHARD = 1 << 19
_VOTES_PER_SECTION = 1 << 22


@dataclass(frozen=True)
class Baskets:
    """Each customer's distinct ``Products``, encoded as zero-based indices.

    ``products`` maps each ``ProductNo`` to its name, its number of ``Buyers`` and the IDs of those
    with giant baskets (``Giants``).
    """

    table: DataFrame
    products: Lookup
    customer_count: int

    @classmethod
    def of(cls, orders: DataFrame, product_order: SortOrder) -> "Baskets":
        """Build baskets from the orders with a non-null customer and product."""
        purchases = materialize(
            orders.select("CustomerID", "ProductName").dropna().distinct()
        )
        buyer_counts = purchases.groupBy("ProductName").agg(
            F.count("*").alias("Buyers")
        )
        ranked = apply_range_partitioned_window(
            buyer_counts, keys=[], order=product_order, number="Rank"
        )
        indexed = ranked.selectExpr(
            "ProductName", "Buyers", "int(Rank - 1) as ProductNo"
        )
        product_index = Lookup(indexed, "ProductName", rows_per_key="Buyers")
        baskets, metrics = materialize_with_metrics(
            product_index.attach(purchases)
            .groupBy("CustomerID")
            .agg(F.collect_list("ProductNo").alias("Products")),
            customers=F.count("*"),
        )
        giant_basket_buyers = (
            _explode_baskets(baskets.filter(F.size("Products") > GIANT_BASKET))
            .groupBy("ProductNo")
            .agg(F.sort_array(F.collect_list("CustomerID")).alias("Giants"))
        )
        products = product_index.table.join(giant_basket_buyers, "ProductNo", "left")
        product_details = products.withColumn("Giants", F.expr("nvl(Giants, array())"))
        # Baskets are small but expensive to process, so set the partition count explicitly.
        num_partitions = int(
            orders.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        repartitioned = baskets.repartition(num_partitions, "CustomerID")
        return cls(
            repartitioned, Lookup(product_details, "ProductNo"), metrics["customers"]
        )

    def ordinary_pairs(self) -> DataFrame:
        """Return the (``ProductNo``, ``PartnerNo``) pairs of each regular basket, with self-pairs."""
        return (
            self.table.filter(F.size("Products") <= GIANT_BASKET)
            .select(F.explode("Products").alias("ProductNo"), "Products")
            .select(
                "ProductNo",
                F.explode("Products").alias("PartnerNo"),
                F.lit(1).alias("Shared"),
            )
        )

    def best_partners(self, count: int) -> DataFrame:
        """Return each product's top ``count`` partners by ``Shared`` buyers, then by lowest index.

        A top partner either co-occurs with the product in a regular basket or ranks among the top
        on giant baskets alone. The exact giant-basket count is added to each such candidate.
        """
        regular_pairs = self.ordinary_pairs()
        candidates = materialize(
            regular_pairs.union(
                self._best_by_giants(count + 1).withColumn("Shared", F.lit(0))
            )
            .filter("ProductNo != PartnerNo")
            .groupBy("ProductNo", "PartnerNo")
            .agg(F.sum("Shared").alias("Shared"))
        )
        partners = self.products.extended(_alias_as_partners).keyed_by("PartnerNo")
        pair_counts = partners.attach(self.products.attach(candidates)).withColumn(
            "Shared", F.expr("Shared + size(array_intersect(Giants, PartnerGiants))")
        )
        return top_n_per_group(
            pair_counts, ["ProductNo"], [F.desc("Shared"), "PartnerNo"], count
        )

    def _best_by_giants(self, count: int) -> DataFrame:
        """Return each product's top ``count`` partners by shared giant baskets, allowing itself."""
        members = self.products.table.filter("size(Giants) > 0").select(
            "ProductNo", "Giants"
        )
        representatives = top_n_per_group(
            members, ["Giants"], ["ProductNo"], count
        ).withColumn("CustomerID", F.explode("Giants"))
        pruned_baskets = representatives.groupBy("CustomerID").agg(
            F.collect_list("ProductNo").alias("Leading")
        )
        overlap_counts = (
            Lookup(pruned_baskets, "CustomerID", rows_per_key="size(Leading)")
            .attach(representatives.filter("Position = 1"))
            .select("Giants", F.explode("Leading").alias("PartnerNo"))
            .groupBy("Giants", "PartnerNo")
            .count()
        )
        top_partners = (
            top_n_per_group(
                overlap_counts, ["Giants"], [F.desc("count"), "PartnerNo"], count
            )
            .groupBy("Giants")
            .agg(F.collect_list("PartnerNo").alias("Best"))
        )
        return (
            Lookup(top_partners, "Giants")
            .attach(members)
            .select("ProductNo", F.explode("Best"))
        )


def _explode_baskets(baskets: DataFrame) -> DataFrame:
    return baskets.select("CustomerID", F.explode("Products").alias("ProductNo"))


def _alias_as_partners(products: DataFrame) -> DataFrame:
    return products.selectExpr(
        "ProductNo as PartnerNo",
        "ProductName as PartnerName",
        "Buyers as PartnerBuyers",
        "Giants as PartnerGiants",
    )


def product_affinity(orders: DataFrame, partners: int = 5) -> DataFrame:
    """Return each product's top partners by number of shared buyers, breaking ties by name.

    ``Confidence`` is the fraction of the product's buyers who also bought the partner. ``Lift`` is
    the confidence divided by the fraction of all customers who bought the partner.
    """
    baskets = Baskets.of(orders, ["ProductName"])
    return baskets.best_partners(partners).selectExpr(
        "ProductName",
        "Position",
        "PartnerName",
        "Shared as SharedCustomers",
        "Shared / Buyers as Confidence",
        f"Shared / Buyers / (PartnerBuyers / {baskets.customer_count}) as Lift",
    )


def recommend_products(orders: DataFrame, count: int = 5) -> DataFrame:
    """Recommend the top ``count`` unpurchased products for each customer.

    Each purchased product votes for every other product with the fraction of its buyers who bought
    both. Scores sum all votes, without truncation. Popularity (buyer count) breaks ties and fills
    any remaining positions.

    Products with the same giant-basket buyers form a group (``Kind``). Giant baskets contribute
    equally to every score in a group, so that contribution is a single group-level vote.
    """
    baskets = Baskets.of(orders, [F.desc("Buyers"), "ProductName"])
    products = _add_product_groups(baskets.products.table)
    votes = _compute_regular_basket_votes(baskets).union(
        _compute_large_basket_votes(products)
    )
    scores = _score_top_candidates(baskets, products, votes, count)
    top_products = top_n_per_group(
        scores, ["CustomerID"], [F.desc("Score"), "ProductNo"], count
    )
    recommendations = baskets.products.attach(materialize(top_products))
    return recommendations.select("CustomerID", "Position", "ProductName")


def _add_product_groups(products: DataFrame) -> DataFrame:
    """Add ``Kind`` (lowest index with the same ``Giants``) and ``Place`` (1-based rank in it)."""
    groups = Lookup(
        products.groupBy("Giants").agg(F.min("ProductNo").alias("Kind")), "Giants"
    )
    members = groups.attach(products.select("ProductNo", "Buyers", "Giants"))
    return materialize(
        apply_range_partitioned_window(members, ["Kind"], ["ProductNo"], number="Place")
    )


def _build_vote_sql(shared_buyers_sql: str) -> str:
    return f"int(bigint({shared_buyers_sql}) * {_VOTE_SCALE} div (Buyers + {_SHRINKAGE_BUYERS}))"


def _compute_regular_basket_votes(baskets: Baskets) -> DataFrame:
    """Compute votes for the pairs in regular baskets, excluding the giant-basket contribution."""
    pair_counts = materialize(
        baskets.ordinary_pairs()
        .groupBy("ProductNo", "PartnerNo")
        .agg(F.sum("Shared").alias("Shared"))
    )
    partners = baskets.products.extended(_alias_as_partners).keyed_by("PartnerNo")
    vote_sql = f"{_build_vote_sql('Shared + SharedGiants')} - {_build_vote_sql('SharedGiants')} as Vote"
    return (
        partners.attach(baskets.products.attach(pair_counts))
        .withColumn(
            "SharedGiants", F.expr("size(array_intersect(Giants, PartnerGiants))")
        )
        .selectExpr("ProductNo", "PartnerNo as Choice", vote_sql)
    )


def _compute_large_basket_votes(products: DataFrame) -> DataFrame:
    """Compute each product's giant-basket vote for every group it shares a giant basket with.

    A group's ``Choice`` is encoded as ``-1 - Kind`` so it cannot collide with a product index.
    """
    group_buyers = products.filter("Place = 1").select(
        "Kind", F.explode("Giants").alias("CustomerID")
    )
    groups_by_customer = group_buyers.groupBy("CustomerID").agg(
        F.collect_list("Kind").alias("Kinds")
    )
    overlaps = (
        Lookup(groups_by_customer, "CustomerID", rows_per_key="size(Kinds)")
        .attach(group_buyers)
        .select("Kind", F.explode("Kinds").alias("Choice"))
        .groupBy("Kind", "Choice")
        .agg(F.count("*").alias("Shared"))
        .groupBy("Kind")
        .agg(F.collect_list(F.struct("Choice", "Shared")).alias("Overlaps"))
    )
    return (
        Lookup(overlaps, "Kind")
        .attach(products.drop("Giants"))
        .selectExpr("ProductNo", "Buyers", "inline(Overlaps)")
        .selectExpr(
            "ProductNo", "-1 - Choice as Choice", f"{_build_vote_sql('Shared')} as Vote"
        )
    )


def _score_top_candidates(
    baskets: Baskets, products: DataFrame, votes: DataFrame, count: int
) -> DataFrame:
    """Return the top ``count`` unpurchased products by ``Score`` per customer and product section.

    Customers are partitioned into shards and products into sections, both of bounded size. Each
    ``Cell`` receives one shard's baskets and a single copy of their products' votes for one
    section. It emits only its top candidates, so a customer's individual votes and remaining scores
    are never shuffled, sorted or materialized.
    """
    votes, metrics = materialize_with_metrics(votes, votes=F.count("*"))
    num_purchases = products.agg(F.sum("Buyers")).first()[0] or 0
    num_sections = max(
        1, min(baskets.products.row_count, 1 + metrics["votes"] // _VOTES_PER_SECTION)
    )
    parallelism = votes.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        parallelism // num_sections, 1 + num_purchases // _PURCHASES_PER_SHARD
    )

    def explode_range(stop: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(stop - 1)))

    def group_by_cell(df: DataFrame) -> GroupedData:
        with_cell = df.withColumn("Cell", F.expr(f"Shard * {num_sections} + Section"))
        return with_cell.repartitionById(num_shards * num_sections, "Cell").groupBy(
            "Cell"
        )

    members = products.selectExpr(
        "ProductNo", "Kind", "Place", f"ProductNo % {num_sections} Section"
    )
    group_sections = members.groupBy(F.expr("-1 - Kind as Choice")).agg(
        F.collect_set("Section").alias("Sections")
    )
    group_votes = Lookup(group_sections, "Choice").attach(votes.filter("Choice < 0"))
    vote_vectors = (
        votes.filter("Choice >= 0")
        .withColumn("Section", F.col("Choice") % num_sections)
        .union(group_votes.select(*votes.columns, F.explode("Sections")))
        .groupBy("ProductNo", "Section")
        .agg(F.collect_list(F.struct("Choice", "Vote")).alias("Ballot"))
        .selectExpr(
            "ProductNo", "Section", "Ballot.Choice as Choices", "Ballot.Vote as Votes"
        )
    )
    shard = F.expr(f"int(pmod(xxhash64(CustomerID), {num_shards}))").alias("Shard")
    product_shards = (
        _explode_baskets(baskets.table).select("ProductNo", shard).distinct()
    )
    section_rows = vote_vectors.join(product_shards, "ProductNo").unionByName(
        members.withColumn("Shard", explode_range(num_shards)), allowMissingColumns=True
    )
    customers = baskets.table.select(
        "*", shard, explode_range(num_sections).alias("Section")
    )
    schema = baskets.table.selectExpr(
        "CustomerID", "0 as ProductNo", "0L as Score"
    ).schema
    cogrouped = group_by_cell(customers).cogroup(group_by_cell(section_rows))
    return cogrouped.applyInArrow(
        lambda left, right: rank_top_products(count, left, right), schema.toNullable()
    )
