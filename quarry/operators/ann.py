"""Approximate nearest neighbours from lists of the items that stand out.

Item vectors have many small components and queries have few, so an item near
a query nearly always has one of the query's components among the largest (or,
if negative, the smallest) that any item has there. For every component and
sign there is a list of the items in that outer ``share``; the limits come from
quantiles over a sample of bounded size, and every item is listed. A query meets only the items in the lists of its own
components, which is a small part of all.

Queries and items meet in a shuffle, in groups of bounded size. Each task makes
the lists of its own items, so that no item is sent once for each of its lists,
and returns only the best ``k`` items of a query. Returned distances are exact;
a true neighbour is missed only when no list of the query has it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.retrieval import QUERY_BLOCK_ROWS, best_of_groups, first_of_each, matrix, meeting, nearest, top_k

# Items that the limits of the lists are taken from, at most (20 MB of weights).
SAMPLE_ROWS = 20_000
# Items whose lists are worked out at once.
LISTED_ROWS = 1024


def _limits(items: DataFrame, id_cols: Sequence[str], share: float) -> tuple[np.ndarray, np.ndarray]:
    """For each component of the unit vectors, the values below and above which
    about ``share`` of the items lie, from ``SAMPLE_ROWS`` items picked by a
    hash of their ids."""
    some = items.where(F.exists("_w", lambda x: x != 0)).orderBy(F.xxhash64(*id_cols)).limit(SAMPLE_ROWS)
    rows = some.select("_w").toArrow().column("_w")
    if not len(rows):
        return np.empty(0), np.empty(0)
    w = rows.combine_chunks().flatten().to_numpy().reshape(len(rows), -1).astype(np.float64)
    return tuple(np.quantile(w / np.sqrt((w * w).sum(axis=1))[:, None], [share, 1 - share], axis=0))


def _listed(low: np.ndarray, high: np.ndarray):
    """Add to every item the lists that it belongs to, as ``_lists``."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if len(low) else 0, LISTED_ROWS):
                some = batch.slice(start, LISTED_ROWS)
                w = matrix(some.column("_w")).astype(np.float64)
                unit = w / np.maximum(np.sqrt((w * w).sum(axis=1)), 1)[:, None]
                row, component = np.nonzero(((w > 0) & (unit >= high)) | ((w < 0) & (unit <= low)))
                numbers = np.where(w[row, component] > 0, component + 1, -component - 1)
                ends = np.searchsorted(row, np.arange(len(w) + 1)).astype(np.int32)
                of_item = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers, pa.int64()))
                yield pa.RecordBatch.from_arrays([*some.columns, of_item], [*some.schema.names, "_lists"])

    return lists


def approx_knn_join(
    queries: DataFrame,
    items: DataFrame,
    k: int = 4,
    query_id: str = "question_id",
    id_cols: Sequence[str] = ("page_id", "chunk_no"),
    weights: str = "weights",
    share: float = 0.02,
    least: int = 64,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Approximately the ``k`` nearest items of every query, with exact
    distances: ``(query_id, rank, *id_cols, distance)``. A list has ``share``
    of all items, and ``least`` items where that is more.

    A query of zeros is equally far from all items but those of zeros, so its
    nearest ones are the same for all such queries. They form a list that every
    query meets, so each gets ``k`` items if there are as many.
    """
    id_cols = list(id_cols)
    it = items.select(*id_cols, F.col(weights).alias("_w"))
    share = min(1.0, max(share, least / max(it.count(), 1)))
    low, high = _limits(it, id_cols, share)
    common = it.select(*id_cols, F.exists("_w", lambda x: x != 0).alias("_any")).orderBy("_any", *id_cols).limit(k)
    marked = it.join(F.broadcast(common.select(*id_cols, F.lit(True).alias("_common"))), id_cols, "left")
    asked = queries.select(F.col(query_id).alias("_qid"), F.col(weights).alias("_w"))
    asked, offered, groups = meeting(asked, marked, id_cols, block_rows)

    def best(some: pa.Table, part: pa.Table) -> pd.DataFrame:
        return nearest_in_lists(some, part, low, high, k, id_cols)

    return top_k(best_of_groups(asked, offered, groups, best, id_cols), k, query_id, id_cols)


def nearest_in_lists(asked: pa.Table, items: pa.Table, low: np.ndarray, high: np.ndarray, k: int, id_cols: Sequence[str]) -> pd.DataFrame:
    """The ``k`` nearest of ``items`` for every query in ``asked``, of those in
    the lists of its components and the ``_common`` ones."""
    items = items.sort_by([(c, "ascending") for c in id_cols])
    q, w = matrix(asked["_w"]), matrix(items["_w"])
    lists = [part.column("_lists") for batch in items.select(["_w"]).combine_chunks().to_batches() for part in _listed(low, high)(iter([batch]))]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]

    def compare(askers: np.ndarray, rows: np.ndarray) -> None:
        if len(askers) and len(rows):
            query, item, distance = nearest(q[askers], w[rows], k)
            found.append((askers[query], rows[item], distance))

    compare(np.arange(len(q)), np.flatnonzero(items["_common"].is_valid().to_numpy()))
    if lists:
        lists = pa.chunked_array(lists).combine_chunks()
        number, row = lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        order = np.argsort(number, kind="stable")
        number, row = number[order], row[order]
        for name in np.unique(number):
            of_query = q[:, abs(name) - 1]
            compare(np.flatnonzero(of_query > 0 if name > 0 else of_query < 0), row[slice(*np.searchsorted(number, [name, name + 1]))])
    query, item, distance = first_of_each(*map(np.concatenate, zip(*found, strict=True)), k)
    ids = items.select(list(id_cols)).to_pandas().iloc[item].reset_index(drop=True)
    return ids.assign(_qid=asked["_qid"].to_numpy()[query], distance=distance)
