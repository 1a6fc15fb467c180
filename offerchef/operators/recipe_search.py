"""The best recipe for each list of one tile, found inside a task.

Lists and recipes are narrowed together by the needed ingredients that they share, rarest first. A
recipe may pass over only as many as it may have extras. Small groups are compared directly.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_SHARED_INGREDIENTS = 4
_DIRECT_PAIRS = 8_000_000
_DIRECT_SIDE = 128
_MAX_CELLS_PER_CHUNK = 500_000
_HOLDING_BITS = 2**29


def find_best_recipes_in_tile(
    lists: pa.Table, recipes: pa.Table, max_extra: int
) -> pa.Table:
    """``list_id``, ``n_offered``, ``n_extra`` and ``place`` for the lists that a recipe suits."""
    recipes = recipes.sort_by("place")
    found = [np.empty((4, 0), np.int64)]
    n_items = len(pc.unique(pc.list_flatten(lists["items"])))
    step = max(1, _HOLDING_BITS // (n_items + 1))
    for start in range(0, len(lists) if len(recipes) else 0, step):
        part = lists.slice(start, step)
        score, recipe = _RecipeSearch(part["items"], recipes, max_extra).run()
        n_offered, spare = np.divmod(score, max_extra + 1)
        places = recipes["place"].to_numpy()[recipe]
        rows = np.stack(
            [part["list_id"].to_numpy(), n_offered, max_extra - spare, places]
        )
        found.append(rows[:, n_offered > 0])
    return pa.table(
        list(np.hstack(found)), ["list_id", "n_offered", "n_extra", "place"]
    )


def _flatten_arrays(arrays: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The row number and the value of every array element."""
    rows = np.repeat(
        np.arange(len(arrays), dtype=np.int32), pc.list_value_length(arrays)
    )
    return rows, pc.list_flatten(arrays).to_numpy()


class _RecipeSearch:
    """Ingredients are numbered from the rarest up; 0 stands for those that no list holds."""

    def __init__(
        self, items: pa.ChunkedArray, recipes: pa.Table, max_extra: int
    ) -> None:
        counts = pc.value_counts(pc.list_flatten(items))
        self.known = counts.field("values").take(
            pc.sort_indices(counts.field("counts"))
        )
        self.max_extra = max_extra
        self.holds = np.zeros((len(items), len(self.known) // 8 + 1), np.uint8)
        rows, held = self._numbered(items)
        np.bitwise_or.at(
            self.holds, (rows, held >> 3), (1 << (held & 7)).astype(np.uint8)
        )
        self.needed, self.staples = (
            self._sorted(recipes[own]) for own in ("needed", "staples")
        )
        written = pc.binary_join(recipes["staples"].cast(pa.list_(pa.string())), ",")
        self.staple_set = pc.index_in(written, pc.unique(written)).to_numpy()
        self.score, self.recipe = np.zeros((2, len(items)), np.int64)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        """Each list's best score, which grows with offers and then with spare extras, and whose."""
        recipes = np.arange(len(self.staple_set))
        self._narrow(np.arange(len(self.holds)), recipes, np.zeros_like(recipes), 0)
        return self.score, self.recipe

    def _numbered(self, arrays: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        rows, values = _flatten_arrays(arrays)
        return rows, pc.index_in(values, self.known).fill_null(-1).to_numpy() + 1

    def _sorted(
        self, arrays: pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, values = self._numbered(arrays)
        sizes = np.bincount(rows, minlength=len(arrays))
        return values[np.lexsort((values, rows))], np.cumsum(sizes) - sizes, sizes

    def _narrow(
        self, lists: np.ndarray, recipes: np.ndarray, passed: np.ndarray, n_shared: int
    ):
        sides = len(lists), len(recipes)
        is_small = min(sides) <= _DIRECT_SIDE or sides[0] * sides[1] <= _DIRECT_PAIRS
        if is_small or n_shared == _MAX_SHARED_INGREDIENTS:
            self._compare(lists, recipes)
            return
        values, starts, sizes = self.needed
        n_unshared = sizes[recipes] - n_shared

        # Where no further needed ingredient is shared, one recipe wins for each set of staples.
        ending = np.flatnonzero(n_unshared <= self.max_extra)
        ending = recipes[ending[np.argsort(n_unshared[ending], kind="stable")]]
        _, winners = np.unique(self.staple_set[ending], return_index=True)
        self._compare(lists, np.sort(ending[winners]))

        may_pass = np.arange(self.max_extra + 1)
        rows, passed = np.nonzero(
            (may_pass >= passed[:, None]) & (may_pass < n_unshared[:, None])
        )
        recipes = recipes[rows]
        following = values[starts[recipes] + n_shared + passed]
        order = np.argsort(following, kind="stable")
        items, firsts = np.unique(following[order], return_index=True)
        for item, group in zip(items.tolist(), np.split(order, firsts[1:])):
            holders = lists[self.holds[lists, item >> 3] & (1 << (item & 7)) > 0]
            self._narrow(holders, recipes[group], passed[group], n_shared + 1)

    def _compare(self, lists: np.ndarray, recipes: np.ndarray) -> None:
        """Score every pair. The recipes come in order of place, so the first best one wins."""
        if not len(lists) or not len(recipes):
            return
        n_needed = self.needed[2][recipes]
        highest = (int((n_needed + self.staples[2][recipes]).max()) + 1) * (
            self.max_extra + 1
        )
        kind = np.min_scalar_type(-highest - 1)
        layouts = [
            _index_ingredients_by_position(*own, recipes)
            for own in (self.needed, self.staples)
        ]
        widest = max(
            len(recipes), self.holds.shape[1], *(len(items) for items, _ in layouts)
        )
        step = max(16, _MAX_CELLS_PER_CHUNK // widest)
        for part in np.split(lists, range(step, len(lists), step)):
            holds = np.ascontiguousarray(self.holds[part].T)
            needed, staples = counts = np.zeros((2, len(recipes), len(part)), kind)
            for count, (items, positions) in zip(counts, layouts):
                has = (
                    holds[items >> 3] >> (items & 7).astype(np.uint8)[:, None] & 1
                ).view(np.int8)
                for rows, item in positions:
                    count[rows] += has[item]
            spare = needed + (self.max_extra - n_needed).astype(kind)[:, None]
            scores = ((needed + staples) * (self.max_extra + 1) + spare) * (spare >= 0)
            top = scores.max(axis=0)
            close = np.flatnonzero(top >= np.maximum(self.score[part], 1))
            part = part[close]
            top = top[close]
            best = recipes[scores[:, close].argmax(axis=0)]
            wins = (top > self.score[part]) | (best < self.recipe[part])
            self.score[part[wins]], self.recipe[part[wins]] = top[wins], best[wins]


def _index_ingredients_by_position(
    values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, recipes: np.ndarray
):
    """Some recipes' distinct ingredients, and per position the rows that have one and which."""
    starts, sizes = starts[recipes], sizes[recipes]
    rows = [(sizes > at).nonzero()[0] for at in range(max(sizes.max(), 1))]
    found = [values[starts[own] + at] for at, own in enumerate(rows)]
    items = np.unique(np.concatenate(found))
    return items, [
        (own, np.searchsorted(items, item)) for own, item in zip(rows, found)
    ]
