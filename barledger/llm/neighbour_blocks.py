"""Arrow and NumPy kernels that process one block of graph nodes or queries, or one shard."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

_PAIRS_PER_BATCH = 1 << 18
_REQUESTS_PER_BATCH = 1024
# Fraction of the beam that a search expands per step.
_EXPAND_FRACTION = 2 / 3
# Each step scans the whole index, which is rarely worth it for the last few nodes of a beam.
_MAX_UNEXPANDED_FRACTION = 0.25
# A prime modulus and its golden-ratio multiplier, so ids hash evenly regardless of their stride.
_HASH_PRIME = 2_147_483_647
_HASH_FACTOR = 1_327_217_885


def shard_of(node_ids: Column | np.ndarray, num_shards: int) -> Column | np.ndarray:
    """Return each node's shard id, using a hash that is identical in Spark and NumPy."""
    return (
        (node_ids % _HASH_PRIME + _HASH_PRIME) * _HASH_FACTOR % _HASH_PRIME % num_shards
    )


def build_member_requests(neighbourhoods: pa.Table, num_shards: int) -> pa.Table:
    """List the distinct nodes (`wanted`) that each `block` needs from each `shard`."""
    row_indices, node_ids = _flatten(neighbourhoods["wanted"])
    requests = _split_by_shard(
        neighbourhoods["block"].to_numpy()[row_indices], node_ids, num_shards
    )
    return requests.rename_columns(["block", "shard", "wanted"])


def pack_members(orders: pa.Table, members: pa.Table) -> pa.Table:
    """Serialize the members for each request in `orders` into one Arrow IPC payload (`parcel`).

    A single binary value is far cheaper to shuffle than individual rows.
    """
    members = (
        members.select(["node", "vector", "to_beat"]).sort_by("node").combine_chunks()
    )
    ids, payloads = members["node"].to_numpy(), []
    for requested_ids in orders["wanted"]:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, members.schema) as writer:
            writer.write_table(
                members.take(np.searchsorted(ids, requested_ids.values.to_numpy()))
            )
        payloads.append(pa.array([sink.getvalue().to_pybytes()], pa.binary()))
    return pa.table(
        {"block": orders["block"], "parcel": pa.chunked_array(payloads, pa.binary())}
    )


def propose_neighbours(
    neighbourhoods: pa.Table, payloads: pa.Table, degree: int
) -> pa.Table:
    """Return each member's top new candidates that score higher than its worst neighbour."""
    tables = (
        pa.ipc.open_stream(payload.as_buffer()).read_all()
        for payload in payloads["parcel"]
    )
    members = pa.concat_tables(tables).sort_by("node")
    ids = members["node"].to_numpy()
    vectors = _to_padded_matrix(members["vector"])
    row_indices, member_ids = _flatten(neighbourhoods["wanted"])
    sizes = np.bincount(row_indices, minlength=neighbourhoods.num_rows)
    positions = np.arange(sizes.max())
    is_present = positions < sizes[:, None]
    is_new = positions < neighbourhoods["n_new"].to_numpy()[:, None]
    member_indices = np.zeros(is_present.shape, np.int64)
    member_indices[is_present] = np.searchsorted(ids, member_ids)
    thresholds = np.where(
        is_present, members["to_beat"].to_numpy()[member_indices], np.inf
    )

    results = []
    batch_size = max(1, _PAIRS_PER_BATCH // len(positions) ** 2)
    for start in range(0, len(member_indices), batch_size):
        batch = slice(start, start + batch_size)
        batch_vectors = vectors[member_indices[batch]].astype(np.float64)
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        scores[:, positions, positions] = -np.inf
        scores.transpose(0, 2, 1)[~is_present[batch]] = -np.inf
        is_candidate = scores > thresholds[batch, :, None]
        if len(positions) > 2 * degree:
            is_candidate &= scores >= np.partition(scores, -degree)[:, :, -degree, None]
        is_candidate &= is_new[batch, :, None] | is_new[batch, None, :]
        hits = np.flatnonzero(is_candidate)
        group, src, dst = np.unravel_index(hits, is_candidate.shape)
        results.append(
            (
                member_indices[batch][group, src],
                member_indices[batch][group, dst],
                scores.ravel()[hits],
            )
        )

    nodes, candidates, scores = map(np.concatenate, zip(*results))
    top_indices = _top_k_per_owner(nodes, candidates, scores, degree)
    source_indices, counts = np.unique(nodes[top_indices], return_counts=True)
    proposals = {
        "neighbours": ids[candidates[top_indices]],
        "scores": scores[top_indices],
    }
    list_columns = {
        name: _to_list_array(counts, values) for name, values in proposals.items()
    }
    return pa.table({"node": ids[source_indices], **list_columns})


def merge_proposals(current: pa.Table, proposed: pa.Table, degree: int) -> pa.Table:
    """Keep each node's top `degree` current or proposed neighbours, flagging the latter as new."""
    current = current.sort_by("node")
    columns = ["node", "neighbours", "scores"]
    tables = [current.select(columns), proposed.select(columns)]
    combined = pa.concat_tables(tables, promote_options="default")
    row_indices, candidates = _flatten(combined["neighbours"])
    scores = _flatten(combined["scores"])[1]
    owners = np.searchsorted(current["node"].to_numpy(), combined["node"].to_numpy())[
        row_indices
    ]
    candidate_indices = pc.index_in(candidates, pc.unique(candidates).sort()).to_numpy()
    top_indices = _top_k_per_owner(owners, candidate_indices, scores, degree)
    counts = np.bincount(owners[top_indices], minlength=current.num_rows)
    is_new = row_indices >= current.num_rows
    is_new[~is_new] = _flatten(current["is_new"])[1]
    return pa.table(
        {
            "node": current["node"],
            "neighbours": _to_list_array(counts, candidates[top_indices]),
            "scores": _to_list_array(counts, scores[top_indices]),
            "is_new": _to_list_array(counts, is_new[top_indices]),
        }
    )


def route_searches(searches: pa.Table, links: pa.Table, num_shards: int) -> pa.Table:
    """Build one request per search and `shard` for the frontier nodes and their linked nodes."""
    search_indices, frontier = _flatten(searches["frontier"])
    link_indices = pc.index_in(frontier, links["node"].combine_chunks())
    matched_searches = search_indices[
        link_indices.is_valid().to_numpy(zero_copy_only=False)
    ]
    row_indices, linked = _flatten(links["linked"].take(link_indices.drop_null()))
    in_graph = np.isin(search_indices, matched_searches)
    requests = _split_by_shard(
        np.append(search_indices[in_graph], matched_searches[row_indices]),
        np.append(frontier[in_graph], linked),
        num_shards,
    )
    query_columns = {
        name: searches[name].take(requests["owner"])
        for name in ("query_id", "vector", "to_beat")
    }
    return pa.table(
        {**query_columns, "shard": requests["shard"], "wanted": requests["wanted"]}
    )


def score_requested_nodes(
    requests: pa.Table, nodes: pa.Table, beam_width: int
) -> pa.Table:
    """Score each request's `wanted` nodes in this shard and keep those that can enter its beam."""
    dimensions = max(
        _max_list_length(requests["vector"]), _max_list_length(nodes["vector"])
    )
    nodes = nodes.sort_by("node")
    ids = nodes["node"].to_numpy()
    vectors = _to_padded_matrix(nodes["vector"], dimensions)
    result_ids, result_scores = [], []
    for batch in requests.to_batches(_REQUESTS_PER_BATCH):
        flat_indices = pc.index_in(
            pc.list_flatten(batch["wanted"]), pa.array(ids)
        ).to_numpy()
        indices_per_request = np.split(
            flat_indices, np.cumsum(pc.list_value_length(batch["wanted"]))[:-1]
        )
        queries = _to_padded_matrix(batch["vector"], dimensions).astype(np.float64)
        for query, node_indices, threshold in zip(
            queries, indices_per_request, batch["to_beat"].to_numpy()
        ):
            scores = np.einsum(
                "ij,j->i", vectors[node_indices].astype(np.float64), query
            )
            top_indices = np.flatnonzero(scores >= threshold)
            if len(top_indices) > beam_width:
                top_indices = top_indices[
                    np.lexsort((node_indices[top_indices], -scores[top_indices]))[
                        :beam_width
                    ]
                ]
            result_ids.append(ids[node_indices[top_indices]])
            result_scores.append(scores[top_indices])
    return pa.table(
        {
            "query_id": requests["query_id"],
            "nodes": pa.array(result_ids, pa.list_(pa.int64())),
            "scores": pa.array(result_scores, pa.list_(pa.float64())),
        }
    )


def advance_beams(
    searches: pa.Table, replies: pa.Table, beam_width: int, k: int
) -> pa.Table:
    """Merge replies into each search's beam and select the top unexpanded nodes as its frontier.

    A search terminates once the top `k` nodes of its beam, and most of the others, are expanded.
    A search with no replies has no frontier node in the graph and is dropped.
    """
    replies = replies.sort_by("query_id")
    searches = searches.filter(np.isin(searches["query_id"], replies["query_id"]))
    if not searches.num_rows:
        return searches.drop_columns("block")
    row_indices, candidates = _flatten(replies["nodes"])
    reply_query_ids = replies["query_id"].to_numpy()[row_indices]
    candidate_scores = _flatten(replies["scores"])[1]

    next_state = {name: [] for name in ("beam", "scores", "expanded", "frontier")}
    for row, query_id in enumerate(searches["query_id"].to_numpy()):
        beam, scores, expanded, frontier = (
            searches[name][row].values.to_numpy() for name in next_state
        )
        reply_slice = slice(
            reply_query_ids.searchsorted(query_id),
            reply_query_ids.searchsorted(query_id, "right"),
        )
        beam, unique_indices = np.unique(
            np.append(beam, candidates[reply_slice]), return_index=True
        )
        scores = np.append(scores, candidate_scores[reply_slice])[unique_indices]
        top_indices = np.argsort(-scores, kind="stable")[:beam_width]
        expanded = np.append(expanded, frontier)
        is_unexpanded = ~np.isin(beam[top_indices], expanded)
        is_active = is_unexpanded[
            :k
        ].any() or is_unexpanded.sum() > _MAX_UNEXPANDED_FRACTION * len(top_indices)
        frontier = beam[top_indices][is_unexpanded & is_active][
            : round(_EXPAND_FRACTION * beam_width)
        ]
        for values, value in zip(
            next_state.values(),
            (beam[top_indices], scores[top_indices], expanded, frontier),
        ):
            values.append(value)
    return pa.table(
        {"query_id": searches["query_id"], "vector": searches["vector"], **next_state}
    )


def score_brute_force(
    queries: pa.Table, nodes: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    """Score every node in the batch and return the top `k` for each query, unordered."""
    dimensions = max(
        _max_list_length(queries["vector"]), _max_list_length(nodes["vector"])
    )
    query_vectors = _to_padded_matrix(queries["vector"], dimensions).astype(np.float64)
    scores = (
        query_vectors
        @ _to_padded_matrix(nodes["vector"], dimensions).astype(np.float64).T
    )
    k = min(k, nodes.num_rows)
    top_indices = np.argpartition(scores, -k)[:, -k:]
    return pa.record_batch(
        {
            "query_id": np.repeat(queries["id"].to_numpy(), k),
            "node": nodes["node"].to_numpy()[top_indices].ravel(),
            "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
        }
    )


def _split_by_shard(
    owners: np.ndarray, node_ids: np.ndarray, num_shards: int
) -> pa.Table:
    """Group node ids by `owner` and `shard`, collecting the distinct ids into `wanted`."""
    shard_ids = shard_of(node_ids, num_shards).astype(np.int32)
    pairs = pa.table({"owner": owners, "shard": shard_ids, "node": node_ids})
    grouped = pairs.group_by(["owner", "shard"], use_threads=False).aggregate(
        [("node", "distinct")]
    )
    return grouped.select(["owner", "shard"]).append_column(
        "wanted", grouped["node_distinct"]
    )


def _top_k_per_owner(
    owners: np.ndarray, candidates: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each owner's top `k` candidates, by owner and descending score.

    Duplicate (owner, candidate) pairs keep their first occurrence.
    """
    unique_indices = np.unique(
        owners * (candidates.max(initial=0) + 1) + candidates, return_index=True
    )[1]
    pairs = pa.table({"owner": owners[unique_indices], "score": scores[unique_indices]})
    order = unique_indices[
        pc.sort_indices(pairs, [("owner", "ascending"), ("score", "descending")])
    ]
    sorted_owners = owners[order]
    within_limit = np.ones(len(order), bool)
    within_limit[k:] = sorted_owners[k:] != sorted_owners[:-k]
    return order[within_limit]


def _flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into the row index and value of each element."""
    lengths = pc.list_value_length(lists).to_numpy()
    return (
        np.repeat(np.arange(len(lengths)), lengths),
        pc.list_flatten(lists).to_numpy(),
    )


def _to_list_array(lengths: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), values)


def _max_list_length(lists: pa.ChunkedArray) -> int:
    return pc.max(pc.list_value_length(lists)).as_py() or 0


def _to_padded_matrix(
    vectors: pa.ChunkedArray, dimensions: int | None = None
) -> np.ndarray:
    """Convert vectors to a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros(
        (len(lengths), dimensions or _max_list_length(vectors)), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
