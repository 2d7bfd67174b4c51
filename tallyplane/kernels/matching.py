"""Find near neighbors within the LSH buckets of a batch, without materializing distant pairs as rows."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyplane.kernels.batches import (
    from_packed,
    concat_ranges,
    to_matrix,
    to_packed_binary,
    rebatch_by_group,
)
from tallyplane.kernels.cosine import RANK_SCALE, Block, rank_key

Pairs = tuple[np.ndarray, np.ndarray]

TILE_KEYS = ("table_no", "bucket", "tile")

_MATCH_COLUMNS = ["query_id", "match_id", "distance", "table_no"]
_PRODUCT_CELLS = 2**20
_PAIR_BATCH_SIZE = 2**13
# Buckets with up to this many pairs are processed together, which is cheaper than one matmul each.
_SMALL_BUCKET = 64
# Upper bound on the rounding error of a cosine computed by a matrix product.
_TOLERANCE = 1e-12
# Queries with more candidates than this per requested neighbor fall back to full-precision vectors.
_MAX_CANDIDATES_PER_NEIGHBOR = 16
_BLOCK_ROWS = 512


class VectorBatch(NamedTuple):
    """Vectors with their ids and their bucket keys for all hash tables or only the first few."""

    ids: pa.Array
    block: Block
    buckets: np.ndarray


class _Members(NamedTuple):
    """Selected ``rows`` from one side of the join, sorted by bucket key and then by id."""

    side: VectorBatch
    rows: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, side: VectorBatch, rows: np.ndarray, keys: np.ndarray) -> "_Members":
        sorted_rows = rows[
            np.lexsort((pc.rank(side.ids.take(rows)).to_numpy(), keys[rows]))
        ]
        return cls(side, sorted_rows, keys[sorted_rows])


@dataclass(frozen=True)
class MatchCriteria:
    """Criteria that select pairs at a distance below ``threshold``.

    ``k`` limits each query to its k nearest neighbors. ``unordered`` is for self-joins, and keeps
    only one ordering of each pair. ``error`` is the error bound on approximate distances: a pair
    is kept whenever its true distance could satisfy the criteria.
    """

    threshold: float = math.inf
    k: int | None = None
    unordered: bool = False
    error: float = 0.0

    @property
    def doubt(self) -> float:
        """The margin beyond the k-th nearest distance within which a candidate may be in the top k."""
        return 2 * self.error + 2 / RANK_SCALE

    def screen(self, cosines: np.ndarray) -> Pairs:
        """Return the row and column indices of potential matches in a query-by-candidate matrix.

        If the error bound leaves a query with too many candidates, it is unresolved and gets only
        the sentinel column -1.
        """
        is_close = cosines > 1 - self.threshold - self.error - _TOLERANCE
        is_unresolved = np.zeros(len(cosines), bool)
        if self.k is not None and np.count_nonzero(is_close) > self.k * len(cosines):
            is_close &= (
                cosines
                >= np.partition(cosines, -self.k, axis=1)[:, [-self.k]] - self.doubt
            )
            if self.error:
                is_unresolved = (
                    np.count_nonzero(is_close, axis=1)
                    > _MAX_CANDIDATES_PER_NEIGHBOR * self.k
                )
                is_close[is_unresolved] = False
            elif np.count_nonzero(is_close) > 4 * self.k * len(cosines):
                is_close &= _top_k_candidate_mask(cosines, self.k)
        rows, columns = np.divmod(np.flatnonzero(is_close), cosines.shape[1])
        unresolved_rows = np.flatnonzero(is_unresolved)
        return np.append(rows, unresolved_rows), np.append(
            columns, np.full_like(unresolved_rows, -1)
        )

    def confirm(
        self, left: VectorBatch, right: VectorBatch, pairs: Pairs, table_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left rows, right rows and distances of the pairs that satisfy the criteria.

        ``table_ids`` gives the hash table each pair was found in. To avoid duplicates, a pair is
        skipped if its bucket keys show that it already collided in an earlier table.
        """
        i, j = pairs
        is_earlier_table = np.arange(left.buckets.shape[1]) < table_ids[:, None]
        is_first_collision = ~(
            is_earlier_table & (left.buckets[i] == right.buckets[j])
        ).any(axis=1)
        i = i[is_first_collision]
        j = j[is_first_collision]

        distances = left.block.distances(i, right.block, j)
        selected = np.flatnonzero(distances < self.threshold + self.error)
        if self.k is not None and not self.error:
            id_ranks = pc.rank(right.ids.take(j)).to_numpy()
            selected = selected[
                _top_k_per_group(
                    i[selected],
                    [rank_key(distances[selected]), id_ranks[selected]],
                    self.k,
                )
            ]
        return i[selected], j[selected], distances[selected]


def match_probes(
    batches: Iterator[pa.RecordBatch],
    probes: VectorBatch,
    planes: np.ndarray,
    wanted: MatchCriteria,
) -> Iterator[pa.RecordBatch]:
    """Match batches of candidates against probe vectors replicated to every task."""
    probe_rows = np.arange(len(probes.ids))
    queries_by_table = [
        _Members.of(probes, probe_rows, keys) for keys in probes.buckets.T
    ]
    for batch in batches:
        candidates = to_hashed_vector_batch(batch, planes)
        eligible_rows = _prune_duplicate_vectors(candidates, wanted.k)
        for table_id, queries in enumerate(queries_by_table):
            sorted_candidates = _Members.of(
                candidates, eligible_rows, candidates.buckets[:, table_id]
            )
            table_ids = np.full(len(probe_rows), table_id, np.int32)
            for pairs in _rebatch_pairs(
                _generate_candidate_pairs(queries, sorted_candidates, table_ids, wanted)
            ):
                i, j, distances = wanted.confirm(
                    probes, candidates, pairs, table_ids[pairs[0]]
                )
                columns = [
                    probes.ids.take(i),
                    candidates.ids.take(j),
                    distances,
                    table_ids[i],
                ]
                yield pa.record_batch(columns, _MATCH_COLUMNS)


def match_tiles(
    batches: Iterator[pa.RecordBatch],
    wanted: MatchCriteria,
    decode: Callable[[pa.Array], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Match queries ``a`` to candidates ``b`` within each tile, excluding self-matches.

    Input rows must be contiguous by tile. Within a bucket, output pairs with the same ``block``
    reference only a small set of members. ``b`` is null for a query that
    :meth:`MatchCriteria.screen` left unresolved.
    """
    for input_batch, all_tiles in rebatch_by_group(batches, TILE_KEYS):
        in_multi_row_tile = np.bincount(all_tiles)[all_tiles] > 1
        if not in_multi_row_tile.any():
            continue
        batch, tiles = (
            input_batch.filter(in_multi_row_tile),
            all_tiles[in_multi_row_tile],
        )
        block, table_ids = Block(decode(batch["vector"])), batch["table_no"].to_numpy()
        buckets = to_matrix(batch["buckets"])
        left, right = (
            VectorBatch(batch[id_col], block, buckets)
            for id_col in ("query_id", "match_id")
        )
        queries, candidates = (
            _Members.of(side, np.flatnonzero(side.ids.is_valid()), tiles)
            for side in (left, right)
        )
        is_candidate = np.asarray(right.ids.is_valid())
        for i, j in _rebatch_pairs(
            _generate_candidate_pairs(queries, candidates, table_ids, wanted)
        ):
            # Queries that are also candidates produce self-matches and pairs in both orders.
            keep_mask = (j >= 0) & (
                (i < j) | ~is_candidate[i] if wanted.unordered else i != j
            )
            yield _build_pair_batch(
                batch,
                *wanted.confirm(
                    left, right, (i[keep_mask], j[keep_mask]), table_ids[i[keep_mask]]
                )
            )
            yield _build_pair_batch(
                batch, i[j < 0], j[j < 0], np.zeros(np.count_nonzero(j < 0))
            )


def measure_blocks(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Compute exact distances and yield the pairs below ``threshold``.

    Each ``block`` contains both its pairs and the member vectors they reference.
    """
    for batch, _ in rebatch_by_group(batches, ["block"]):
        members, pairs = (
            batch.filter(batch[name].is_valid()) for name in ("member", "a")
        )
        vectors = Block(from_packed(members["vector"]))
        member_rows = [
            pc.index_in(
                pairs[pair_col],
                pc.if_else(members[id_col].is_valid(), members["member"], None),
            )
            for pair_col, id_col in [("a", "query_id"), ("b", "match_id")]
        ]
        num_chunks = 1 + len(pairs) // _PAIR_BATCH_SIZE
        for i, j, table_ids in np.array_split(
            np.stack([*member_rows, pairs["table_no"]]), num_chunks, axis=1
        ):
            distances = vectors.distances(i, vectors, j)
            ids = members["query_id"].take(i), members["match_id"].take(j)
            yield pa.record_batch([*ids, distances, table_ids], _MATCH_COLUMNS).filter(
                distances < threshold
            )


def count_by_table(
    matches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each batch's matches per hash table, both in total and below ``threshold``."""
    for batch in matches:
        table_ids = batch["table_no"].to_numpy()
        pair_counts = np.bincount(table_ids)
        close_counts = np.bincount(
            table_ids[batch["distance"].to_numpy() < threshold],
            minlength=len(pair_counts),
        )
        yield pa.record_batch(
            {
                "table_no": np.arange(len(pair_counts)),
                "pairs": pair_counts,
                "close": close_counts,
            }
        )


def to_hashed_vector_batch(batch: pa.RecordBatch, planes: np.ndarray) -> VectorBatch:
    """Build a ``VectorBatch`` from ``id`` and ``vector``, computing ``buckets`` if it is missing."""
    block = Block(to_matrix(batch["vector"]))
    has_buckets = "buckets" in batch.schema.names
    return VectorBatch(
        batch["id"],
        block,
        to_matrix(batch["buckets"]) if has_buckets else block.buckets(planes),
    )


def _build_pair_batch(
    batch: pa.RecordBatch, i: np.ndarray, j: np.ndarray, distances: np.ndarray
) -> pa.RecordBatch:
    tiles = batch["tile"].to_numpy()[i].astype(np.int64)
    return pa.record_batch(
        {
            "a": batch["member"].take(i),
            "b": batch["member"].take(pa.array(j, mask=j < 0)),
            "distance": distances,
            "table_no": batch["table_no"].take(i),
            "bucket": batch["bucket"].take(i),
            "block": tiles << 32 | i // _BLOCK_ROWS << 16 | j // _BLOCK_ROWS,
        }
    )


def _top_k_candidate_mask(cosines: np.ndarray, k: int) -> np.ndarray:
    """Flag the entries that could be in their row's top k, allowing for rounding error.

    Ties are broken by lowest column index.
    """
    tiebreakers = np.arange(cosines.shape[1]) / cosines.shape[1]
    best_case, worst_case = (
        rank_key(1 - cosines + error) + tiebreakers
        for error in (-_TOLERANCE, _TOLERANCE)
    )
    return best_case <= np.partition(worst_case, k - 1, axis=1)[:, [k - 1]]


def _prune_duplicate_vectors(side: VectorBatch, k: int | None) -> np.ndarray:
    """Return the rows that can appear in a top-k result: the ``k`` lowest ids per direction."""
    if k is None:
        return np.arange(len(side.ids))
    dedup_keys = to_packed_binary(
        np.hstack([side.block.directions(), side.buckets])
    ).dictionary_encode()
    return _top_k_per_group(
        dedup_keys.indices.to_numpy(), [pc.rank(side.ids).to_numpy()], k
    )


def _top_k_per_group(
    groups: np.ndarray, sort_keys: list[np.ndarray], k: int
) -> np.ndarray:
    """Return the indices of the first ``k`` rows in each group, ordered by ``sort_keys``."""
    indices = np.lexsort([*reversed(sort_keys), groups])
    sorted_groups = groups[indices]
    return indices[
        np.arange(len(indices)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def _generate_candidate_pairs(
    queries: _Members,
    candidates: _Members,
    table_ids: np.ndarray,
    wanted: MatchCriteria,
) -> Iterator[Pairs]:
    """Yield row pairs that share a bucket key and may match. ``table_ids`` is indexed by query row."""
    left, right = queries.side, candidates.side
    keys, query_starts, query_counts = np.unique(
        queries.keys, return_index=True, return_counts=True
    )
    candidate_starts = np.searchsorted(candidates.keys, keys)
    candidate_counts = (
        np.searchsorted(candidates.keys, keys, "right") - candidate_starts
    )
    is_small = query_counts * candidate_counts <= _SMALL_BUCKET

    pairs_per_query = (candidate_counts * is_small).repeat(query_counts)
    yield queries.rows.repeat(pairs_per_query), candidates.rows[
        concat_ranges(candidate_starts.repeat(query_counts), pairs_per_query)
    ]

    for q_start, q_count, c_start, c_count in np.column_stack(
        [query_starts, query_counts, candidate_starts, candidate_counts]
    )[~is_small]:
        bucket = (
            queries.rows[q_start : q_start + q_count],
            candidates.rows[c_start : c_start + c_count],
        )
        for query_rows, candidate_rows in _exclude_compared_block(
            left, right, bucket, table_ids[bucket[0][0]]
        ):
            candidate_units = right.block.units(candidate_rows).T
            num_chunks = math.ceil(
                len(query_rows) * len(candidate_rows) / _PRODUCT_CELLS
            )
            for chunk in (
                query_rows[offset::num_chunks]
                for offset in range(min(num_chunks, len(query_rows)))
            ):
                i, j = wanted.screen(left.block.units(chunk) @ candidate_units)
                yield chunk[i], np.where(j < 0, j, candidate_rows[j])


def _exclude_compared_block(
    left: VectorBatch, right: VectorBatch, bucket: Pairs, table_id: int
) -> list[Pairs]:
    """Split a bucket into row blocks, omitting the largest that collided in an earlier table.

    A tight cluster shares a bucket in nearly every table, but only needs comparing in the first.
    """
    query_rows, candidate_rows = bucket
    if not table_id or len(query_rows) * len(candidate_rows) < _PRODUCT_CELLS:
        return [bucket]
    # If a majority of rows share a key, that key is also the median.
    median_keys = np.sort(left.buckets[query_rows, :table_id], axis=0)[
        len(query_rows) // 2
    ]
    query_mask = left.buckets[query_rows, :table_id] == median_keys
    candidate_mask = right.buckets[candidate_rows, :table_id] == median_keys
    best_table = np.argmax(query_mask.sum(axis=0) * candidate_mask.sum(axis=0))
    in_block = query_mask[:, best_table]
    return [
        (query_rows[~in_block], candidate_rows),
        (query_rows[in_block], candidate_rows[~candidate_mask[:, best_table]]),
    ]


def _rebatch_pairs(chunks: Iterator[Pairs]) -> Iterator[Pairs]:
    """Coalesce small chunks and split large ones to bound both memory and per-chunk overhead."""
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(np.stack(chunk))
        num_buffered += len(chunk[0])
        if num_buffered >= _PAIR_BATCH_SIZE:
            for batch in np.array_split(
                np.hstack(buffer), num_buffered // _PAIR_BATCH_SIZE, axis=1
            ):
                yield tuple(batch)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield tuple(np.hstack(buffer))
