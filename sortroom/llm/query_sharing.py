"""Common subexpression elimination for query scoring: compute shared partial sums only once.

A query's score is a sum over its terms. The *sharing graph* is a DAG with one node per term set
shared by several queries, followed by one node per query. A node's accumulator holds one partial
score per document: the sum of its own terms and its children's accumulators. Every term of a
query reaches that query's node along exactly one path.
"""

from dataclasses import dataclass

import numpy as np

from sortroom.llm import batches

MAX_SHARED_SETS = 1024

# Cost of adding one posting to an accumulator, relative to one cell of a dense accumulator sum.
_POSTING_COST = 32
# Merging two sets costs two additions and saves one for each query that uses both.
_MIN_QUERIES_PER_UNION = 3
_POSTINGS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class SharingGraph:
    """A DAG stored as (term, node) edges and topologically sorted (child, parent) edges."""

    n_shared: int
    n_queries: int
    term_edges: np.ndarray
    node_edges: np.ndarray

    def accumulate(
        self,
        doc_freqs: np.ndarray,
        doc_indices: np.ndarray,
        impacts: np.ndarray,
        n_documents: int,
    ) -> np.ndarray:
        """Return the query-by-document score matrix, given postings concatenated in term order."""
        accumulators = np.zeros((self.n_shared + self.n_queries, n_documents), np.int64)
        offsets = batches.lengths_to_offsets(doc_freqs)
        for edge_slice in batches.slice_by_weight(
            doc_freqs[self.term_edges[:, 0]], _POSTINGS_PER_BATCH
        ):
            terms, nodes = self.term_edges[edge_slice].T
            postings = batches.concat_ranges(offsets[terms], doc_freqs[terms])
            flat_indices = (
                np.repeat(nodes * n_documents, doc_freqs[terms]) + doc_indices[postings]
            )
            np.add.at(accumulators.reshape(-1), flat_indices, impacts[postings])
        for child, parent in self.node_edges.tolist():
            accumulators[parent] += accumulators[child]
        return accumulators[self.n_shared :]


def build_sharing_graph(
    queries: np.ndarray,
    terms: np.ndarray,
    density: np.ndarray,
    max_shared: int = MAX_SHARED_SETS,
) -> SharingGraph:
    """Build the sharing graph from distinct (query, term) pairs.

    `density` is the fraction of documents containing each term. Terms that occur in exactly the
    same queries form the initial sets, if sharing them saves work. The two sets most often used
    together are then merged repeatedly (Paar, 1997). Anything beyond `max_shared` sets is summed
    separately for each query, which is slower but gives the same scores.
    """
    n_queries = int(queries.max()) + 1
    term_to_set, usage = _build_initial_sets(
        queries, terms, density, n_queries, max_shared // 2
    )
    union_edges, usage = _merge_sets(usage, max_shared)
    n_shared = len(usage)

    shared_terms = np.flatnonzero(term_to_set >= 0)
    is_unshared = term_to_set[terms] < 0
    set_edges = np.column_stack([shared_terms, term_to_set[shared_terms]])
    query_edges = np.column_stack([terms[is_unshared], n_shared + queries[is_unshared]])
    node_edges = np.concatenate([union_edges, np.argwhere(usage) + [0, n_shared]])
    return SharingGraph(
        n_shared, n_queries, np.concatenate([set_edges, query_edges]), node_edges
    )


def _build_initial_sets(
    queries: np.ndarray,
    terms: np.ndarray,
    density: np.ndarray,
    n_queries: int,
    max_sets: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's set index (-1 if unshared) and the set-by-query usage matrix."""
    is_common = np.bincount(terms, minlength=len(density)) > 1
    common_terms = np.flatnonzero(is_common)
    pair_mask = is_common[terms]
    incidence = np.zeros((len(common_terms), n_queries), bool)
    incidence[np.searchsorted(common_terms, terms[pair_mask]), queries[pair_mask]] = (
        True
    )
    patterns, pattern_indices = np.unique(
        np.packbits(incidence, axis=1), axis=0, return_inverse=True
    )
    usage = np.unpackbits(patterns, axis=1, count=n_queries)

    cost = _POSTING_COST * np.bincount(
        pattern_indices, density[common_terms], len(usage)
    )
    query_counts = usage.sum(axis=1, dtype=np.int64)
    savings = (query_counts - 1) * cost - query_counts
    top_patterns = np.argsort(-savings, kind="stable")[
        : min(max_sets, np.count_nonzero(savings > 0))
    ]
    pattern_to_set = np.full(len(usage), -1)
    term_to_set = np.full(len(density), -1)
    pattern_to_set[top_patterns] = np.arange(len(top_patterns))
    term_to_set[common_terms] = pattern_to_set[pattern_indices]
    return term_to_set, usage[top_patterns]


def _merge_sets(
    initial_usage: np.ndarray, max_sets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily merge sets, returning the union edges and which sets each query uses directly."""
    n_sets, edges = len(initial_usage), []
    usage = np.zeros((max_sets, initial_usage.shape[1]), np.float32)
    usage[:n_sets] = initial_usage
    cooccurrence = usage @ usage.T
    while 1 < n_sets < max_sets:
        np.fill_diagonal(cooccurrence, 0)
        left, right = divmod(int(cooccurrence[:n_sets].argmax()), max_sets)
        if cooccurrence[left, right] < _MIN_QUERIES_PER_UNION:
            break
        usage[n_sets] = usage[left] * usage[right]
        usage[[left, right]] -= usage[n_sets]
        changed = [left, right, n_sets]
        cooccurrence[changed] = usage[changed] @ usage.T
        cooccurrence[:, changed] = cooccurrence[changed].T
        edges += [(left, n_sets), (right, n_sets)]
        n_sets += 1
    return np.array(edges, np.int64).reshape(-1, 2), usage[:n_sets]
