"""Vectorized top-k companion search for all query materials in a tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_INITIAL_RANKS = 512
_MEMBERS_PER_BATCH = 1_000_000


def find_tile_companions(tile: pa.Table, count: int) -> pa.Table:
    """Return at least the top ``count`` co-occurring materials for each query material.

    Each tile row is a basket with its ``weight``, query materials (``seekers``) and candidate
    materials (``held``). Query materials with the same ``holders`` hash occur in the same baskets
    and are searched once, as a single *profile*.
    """
    queries = tile["seekers"].combine_chunks()
    candidates = tile["held"].combine_chunks()
    materials = candidates.flatten().unique().sort()
    ranks = pc.index_in(candidates.flatten(), materials).to_numpy()
    item_keys = np.sort(
        candidates.value_parent_indices().to_numpy() * len(materials) + ranks
    )

    query_table = pa.Table.from_struct_array(queries.flatten())
    profile_hashes, profile = np.unique(
        query_table["holders"].to_numpy(), return_inverse=True
    )
    profile_basket_keys = np.unique(
        profile * len(tile) + queries.value_parent_indices().to_numpy()
    )
    # Fetch one extra result because self-pairs are filtered out below.
    profile, rank, n_together = _search_top_ranks(
        *np.divmod(profile_basket_keys, len(tile)),
        item_keys,
        len(materials),
        tile["weight"].to_numpy(),
        count + 1,
    )

    top_k = {
        "holders": profile_hashes[profile],
        "companion": materials.take(rank),
        "n_together": n_together,
    }
    result = query_table.group_by(["material_number", "holders"]).aggregate([])
    result = result.join(pa.table(top_k), "holders", join_type="inner").drop_columns(
        "holders"
    )
    result = result.filter(pc.field("material_number") != pc.field("companion"))
    return result.append_column("opco", pa.repeat(tile["opco"][0], len(result)))


def _search_top_ranks(
    profile: np.ndarray,
    basket: np.ndarray,
    item_keys: np.ndarray,
    n_ranks: int,
    weights: np.ndarray,
    count: int,
) -> np.ndarray:
    """Return each profile's top ``count`` materials as stacked rows of profiles, ranks and totals.

    Ties are broken by lowest rank. The search range expands from the lowest ranks, and a profile
    terminates early once ``count`` materials occur in all of its baskets.
    """
    upper_bounds = np.bincount(profile, weights[basket])
    results = [np.zeros((3, 0), np.int64)]
    rank_limit = _INITIAL_RANKS
    while len(profile):
        starts = np.searchsorted(item_keys, basket * n_ranks)
        sizes = (
            np.searchsorted(item_keys, basket * n_ranks + min(rank_limit, n_ranks))
            - starts
        )
        profile_offsets = (np.cumsum(sizes) - sizes)[np.searchsorted(profile, profile)]
        split_points = (
            np.flatnonzero(np.diff(profile_offsets // _MEMBERS_PER_BATCH)) + 1
        )

        top_k = []
        for batch in np.split(np.arange(len(profile)), split_points):
            pair_idx = np.repeat(batch, sizes[batch])
            offset_from_end = np.arange(len(pair_idx)) - np.repeat(
                np.cumsum(sizes[batch]), sizes[batch]
            )
            rank = (
                item_keys[starts[pair_idx] + sizes[pair_idx] + offset_from_end]
                % n_ranks
            )
            top_k.append(
                _top_k_per_profile(
                    profile[pair_idx], rank, weights[basket[pair_idx]], n_ranks, count
                )
            )
        top_k = np.hstack(top_k)

        n_at_bound = np.bincount(
            top_k[0], top_k[2] == upper_bounds[top_k[0]], len(upper_bounds)
        )
        is_done = (n_at_bound >= count) | (rank_limit >= n_ranks)
        results.append(top_k[:, is_done[top_k[0]]])
        profile, basket, rank_limit = (
            profile[~is_done[profile]],
            basket[~is_done[profile]],
            8 * rank_limit,
        )
    return np.hstack(results)


def _top_k_per_profile(
    profile: np.ndarray, rank: np.ndarray, weight: np.ndarray, n_ranks: int, count: int
) -> np.ndarray:
    group_keys, group_idx = np.unique(profile * n_ranks + rank, return_inverse=True)
    totals = np.stack(
        [
            *np.divmod(group_keys, n_ranks),
            np.bincount(group_idx, weight).astype(np.int64),
        ]
    )
    totals = totals[:, np.lexsort([-totals[2], totals[0]])]
    return totals[
        :, np.arange(len(group_keys)) - np.searchsorted(totals[0], totals[0]) < count
    ]
