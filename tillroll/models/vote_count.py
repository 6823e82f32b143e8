"""Task-local vote aggregation for one customer shard and one product section."""

import sys
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rank_top_products(top_n: int, baskets: pa.Table, section: pa.Table) -> pa.Table:
    """Return the ``top_n`` highest-scoring unpurchased products in ``section`` for each basket.

    Rows of ``section`` with a non-null ``Kind`` are its products. The rest are sparse vote vectors:
    a purchased product's ``Votes`` for its ``Choices``, each of which is a product index or a
    product group encoded as ``-1 - Kind``.

    A top product with no direct votes must be among the first unpurchased products in its group, so
    baskets with few votes can skip a full scan of the section.
    """
    members = section.filter(section["Kind"].is_valid()).sort_by("ProductNo")
    product_ids, group_ids, ranks = (
        members[name].to_numpy() for name in ("ProductNo", "Kind", "Place")
    )
    target_ids = np.concatenate([np.unique(-1 - group_ids), product_ids])
    group_indices = target_ids.searchsorted(-1 - group_ids)
    product_offset = len(target_ids) - len(product_ids)
    rank_order = np.argsort(ranks)
    sorted_ranks = np.sort(ranks)

    votes_by_product = defaultdict(list)
    vote_rows = section.filter(section["Kind"].is_null())
    for source_id, targets, votes in zip(
        vote_rows["ProductNo"].to_pylist(), vote_rows["Choices"], vote_rows["Votes"]
    ):
        indices = target_ids.searchsorted(targets.values.to_numpy())
        votes_by_product[source_id].append(
            (indices, votes.values.to_numpy().astype(np.int64))
        )

    vote_totals = np.zeros(len(target_ids), np.int64)
    basket_indices = []
    top_products = []
    top_scores = []
    for basket_index, products in enumerate(baskets["Products"]):
        purchased = products.values.to_numpy()
        basket_votes = [
            vector
            for product in purchased.tolist()
            for vector in votes_by_product.get(product, ())
        ]
        for indices, votes in basket_votes:
            np.add.at(vote_totals, indices, votes)

        active_indices = candidate_indices = slice(None)
        if 8 * sum(len(indices) for indices, _ in basket_votes) < len(product_ids):
            top_in_group = rank_order[
                : sorted_ranks.searchsorted(len(purchased) + top_n, "right")
            ]
            active_indices = np.concatenate(
                [
                    top_in_group + product_offset,
                    *(indices for indices, _ in basket_votes),
                ]
            )
            candidate_indices = (
                np.unique(active_indices[active_indices >= product_offset])
                - product_offset
            )
        candidates = product_ids[candidate_indices]
        scores = (
            vote_totals[product_offset:][candidate_indices]
            + vote_totals[group_indices[candidate_indices]]
        )
        vote_totals[active_indices] = 0

        purchased_indices = candidates.searchsorted(purchased)
        purchased_indices = purchased_indices[
            purchased_indices < candidates.searchsorted(purchased, "right")
        ]
        scores[purchased_indices] = -1
        for _ in range(min(top_n, len(candidates) - len(purchased_indices))):
            best_index = scores.argmax()
            basket_indices.append(basket_index)
            top_products.append(candidates.item(best_index))
            top_scores.append(scores.item(best_index))
            scores[best_index] = -1

    return pa.table(
        {
            "CustomerID": baskets["CustomerID"].take(
                pa.array(basket_indices, pa.int64())
            ),
            "ProductNo": pa.array(top_products, pa.int32()),
            "Score": pa.array(top_scores, pa.int64()),
        }
    )
