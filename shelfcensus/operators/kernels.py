"""The few array routines that run inside tasks, each on a piece of data of bounded size."""

import sys
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Send these functions along with their tasks, so that executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compare_tile(
    cells: pa.Table,
    sums: Sequence[str],
    below: Mapping[str, tuple[str, str]],
    constants: Sequence[str],
) -> pa.Table:
    """Lay cells out as item-by-member matrices, total them per pair of members, and add the ``constants``."""
    members, first, column = np.unique(
        cells["member"].to_numpy(), return_index=True, return_inverse=True
    )
    row = cells["item"].combine_chunks().dictionary_encode().indices.to_numpy()

    def matrix(values: np.ndarray | float, absent: float = 0.0) -> np.ndarray:
        laid_out = np.full((row.max() + 1, len(members)), absent)
        laid_out[row, column] = values
        return laid_out

    def count_below(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        cells_of = (np.flatnonzero(column == member) for member in range(len(members)))
        return np.stack(
            [(own[mine, None] < other[row[mine]]).sum(axis=0) for mine in cells_of]
        )

    present = matrix(1.0)
    shared = (present.T @ present).astype(np.int64)
    totals = {name: matrix(cells[name].to_numpy()).T @ present for name in sums}
    for name, (own, other) in below.items():
        totals[name] = count_below(
            cells[own].to_numpy(), matrix(cells[other].to_numpy(), absent=-np.inf)
        )

    block, partner = (cells[name].to_numpy()[first] for name in ("block", "partner"))
    a, b = np.nonzero(np.triu(shared, 1) * (partner[:, None] == block))
    pairs = {"member_a": members[a], "member_b": members[b], "shared_cnt": shared[a, b]}
    for name, total in totals.items():
        pairs |= {f"a_{name}": total[a, b], f"b_{name}": total[b, a]}
    return pa.table(
        pairs | {name: pa.repeat(cells[name][0], len(a)) for name in constants}
    )


def link_to_smallest(edges: pa.Table) -> pa.Table:
    """Point each node at the smallest one that it reaches over these edges from ``a`` to ``b``."""
    nodes, ends = np.unique(
        np.concatenate([edges[end].to_numpy() for end in "ab"]), return_inverse=True
    )
    ends = ends.reshape(2, edges.num_rows)
    root = np.arange(len(nodes))
    while (ends[0] != ends[1]).any():
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        ends = root[ends]
    moved = nodes[root] != nodes
    return pa.table({"node": nodes[moved], "parent": nodes[root][moved]})


def solve_group(members: pa.Table, links: pa.Table) -> pa.Table:
    """Solve one connected group's normal equations for the effects that average 0."""
    members = members.sort_by("member")
    ids = members["member"].to_numpy()
    a, b = (
        np.searchsorted(ids, links[end].to_numpy()) for end in ("member_a", "member_b")
    )
    weights = np.zeros((len(ids), len(ids)))
    weights[a, b] = weights[b, a] = links["weight"].to_numpy()
    # The equations fix only differences; adding the mean effect to each one sets that to 0.
    equations = np.diag(weights.sum(axis=1)) - weights + 1 / len(ids)
    effects = np.linalg.solve(equations, members["offset"].to_numpy())
    return pa.table({"member": ids, "effect": effects - effects.mean()})


def first_of_each(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Keep one row of each batch for every value of its filled, numeric ``key``."""
    for batch in batches:
        yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])


def clip_sorted(
    batches: Iterator[pa.RecordBatch], squared_limit: float
) -> Iterator[pa.RecordBatch]:
    """Clip batches that are sorted by key. A batch's last key is held back until it is whole."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch["key"].to_numpy()
        last_key_start = np.searchsorted(keys, keys[-1])
        if last_key_start or (held and held[-1]["key"][0] != batch["key"][0]):
            yield _clip_keys(
                pa.Table.from_batches([*held, batch[:last_key_start]]), squared_limit
            )
            held = []
        held.append(batch[last_key_start:])
    if held:
        yield _clip_keys(pa.Table.from_batches(held), squared_limit)


def _clip_keys(counts: pa.Table, squared_limit: float) -> pa.RecordBatch:
    """Drop the outliers of several whole keys side by side, until a pass finds none."""
    keys, key = np.unique(counts["key"].to_numpy(), return_inverse=True)
    value = counts["value"].to_numpy()
    copies = counts["copies"].to_numpy()
    row_cnt = np.bincount(key, copies).astype(np.int64)
    while True:
        kept_cnt = np.bincount(key, copies).astype(np.int64)
        mean = np.bincount(key, copies * value) / kept_cnt
        squared = (value - mean[key]) ** 2
        outlier = (
            squared * (kept_cnt[key] - 1)
            > squared_limit * np.bincount(key, copies * squared)[key]
        )
        if not outlier.any():
            break
        key = key[~outlier]
        value = value[~outlier]
        copies = copies[~outlier]
    starts = np.searchsorted(key, np.arange(len(keys)))
    ends = {
        "low": np.minimum.reduceat(value, starts),
        "high": np.maximum.reduceat(value, starts),
    }
    return pa.record_batch(
        {"key": keys, "row_cnt": row_cnt, "kept_cnt": kept_cnt, **ends, "mean": mean}
    )
