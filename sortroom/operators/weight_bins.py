"""Quantize term weights for the random forest, using levels learned from the training data.

Nearly all weights of a term are 0, so MLlib's own quantile bins would all lie just above 0. Each
term therefore gets a quantile sketch over the full range of its non-zero weights: a histogram with
log-scale cells about 2% wide, as in DDSketch (Masson, Rim and Lee, 2019). Cells hold integer sums,
so the sketch is independent of task merge order, and it has a few hundred cells at any data size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sortroom.functions.expressions import register_pickle_by_value

register_pickle_by_value(__name__)

CELLS_PER_DOUBLING = 32
MASS_PER_WEIGHT = 1 << 16

_CELLS_HELD = 1 << 20
# Each term occupies only part of the combined cell range of all terms.
_SLOTS_PER_CELL = 4


class _CellHistogram:
    """A dense per-task histogram of total mass and minimum weight, indexed by cell and term."""

    def __init__(self):
        self.first_cell = 0
        self.masses = np.zeros((1, 1), np.int64)
        self.lowest = np.full((1, 1), np.inf)

    def make_room(self, terms: np.ndarray, cells: np.ndarray) -> bool:
        """Grow the arrays to fit these entries, or return False if that exceeds the size limit."""
        n_cells, n_terms = self.masses.shape
        pad_below = self.first_cell - cells.min(initial=self.first_cell)
        pad_above = max(
            cells.max(initial=self.first_cell) + 1 - self.first_cell - n_cells, 0
        )
        pad_terms = max(terms.max(initial=0) + 1 - n_terms, 0)
        if (pad_below + n_cells + pad_above) * (
            n_terms + pad_terms
        ) > _SLOTS_PER_CELL * _CELLS_HELD:
            return False
        if pad_below or pad_above or pad_terms:
            padding = (pad_below, pad_above), (0, pad_terms)
            self.masses = np.pad(self.masses, padding)
            self.lowest = np.pad(self.lowest, padding, constant_values=np.inf)
            self.first_cell -= pad_below
        return True

    def add(
        self,
        terms: np.ndarray,
        cells: np.ndarray,
        masses: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Accumulate entries, which must be within the range allocated by `make_room`."""
        flat_indices = (cells - self.first_cell) * self.masses.shape[1] + terms
        np.add.at(self.masses.ravel(), flat_indices, masses)
        np.minimum.at(self.lowest.ravel(), flat_indices, weights)

    def filled(self) -> list[np.ndarray]:
        """Return each non-empty (term, cell) pair with its total mass and minimum weight."""
        cells, terms = indices = np.nonzero(self.lowest < np.inf)
        return [
            terms,
            cells + self.first_cell,
            self.masses[indices],
            self.lowest[indices],
        ]


def sketch_weights(examples: DataFrame) -> DataFrame:
    """Compute the total `mass` and `lowest` value of `features` per `term_index` and `cell`.

    Examples are weighted by their class `weight`, so rare classes count as much as common ones.
    """
    column_names = ["term_index", "cell", "mass", "lowest"]

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = _CellHistogram()
        for batch in batches:
            offsets, terms, weights = stored_entries(batch["features"])
            masses = np.repeat(batch["mass"].to_numpy(), np.diff(offsets))
            present = weights > 0
            cells = np.floor(
                np.log2(weights[present]) * CELLS_PER_DOUBLING + 0.5
            ).astype(np.int64)
            entries = terms[present], cells, masses[present], weights[present]
            if histogram.make_room(*entries[:2]):
                histogram.add(*entries)
            else:
                yield pa.record_batch(_by_cell(*entries), column_names)
        yield pa.record_batch(histogram.filled(), column_names)

    return (
        examples.select(
            "features", F.ceil(F.col("weight") * MASS_PER_WEIGHT).alias("mass")
        )
        .mapInArrow(
            sketch_partition, "term_index long, cell long, mass long, lowest double"
        )
        .groupBy(F.col("term_index").cast("int").alias("term_index"), "cell")
        .agg(F.sum("mass").alias("mass"), F.min("lowest").alias("lowest"))
    )


def choose_quantization_levels(sketch: DataFrame, n_bins: int) -> DataFrame:
    """Choose ascending quantization levels (`grades`) for each `term_index`, one per non-zero bin.

    The first level is the term's minimum weight, so presence is always distinct from absence. The
    others are the midpoints of equal-mass quantile intervals. Levels that collide in one cell are
    shifted to adjacent cells, so a term with few distinct weights keeps them all.
    """
    if n_bins < 2:
        raise ValueError("A weight needs two bins to tell presence from absence")
    n_levels = n_bins - 1
    term_window = Window.partitionBy("term_index")
    cells = sketch.withColumns(
        {
            "up_to": F.sum("mass").over(term_window.orderBy("cell")),
            "all": F.sum("mass").over(term_window),
        }
    )
    quantile_cells = (
        F.count_if(2 * (n_levels - 1) * F.col("up_to") < (2 * index - 1) * F.col("all"))
        for index in range(n_levels)
    )
    per_term = cells.groupBy("term_index").agg(
        F.sort_array(F.collect_list("lowest")).alias("weights"),
        F.array(*(cell - index for index, cell in enumerate(quantile_cells))).alias(
            "leads"
        ),
    )

    def select_level(_: Column, index: Column) -> Column:
        offset = F.least(
            F.array_max(F.slice("leads", 1, index + 1)), F.size("weights") - n_levels
        )
        return F.get("weights", (index + offset).cast("int"))

    levels = F.array_compact(F.transform("leads", select_level))
    return per_term.select("term_index", levels.alias("grades"))


def bin_edges(levels: DataFrame) -> DataFrame:
    """Return each term's bins: the 1-based `bin_no`, exclusive `lower_edge` and level (`grade`)."""
    previous_level = F.coalesce(F.get("grades", F.col("place") - 1), F.lit(0.0))
    return levels.select("*", F.posexplode("grades").alias("place", "grade")).select(
        "term_index",
        (F.col("place") + 1).alias("bin_no"),
        ((previous_level + F.col("grade")) / 2).alias("lower_edge"),
        "grade",
    )


def build_quantization_table(
    levels: DataFrame, n_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-term arrays of levels (starting at 0) and bin edges, both padded with infinity."""
    rows = levels.collect()
    n_levels = max((len(row.grades) for row in rows), default=1)
    table = np.full((max(n_terms, 1), 1 + n_levels), np.inf)
    table[:, 0] = 0
    for term_index, term_levels in rows:
        table[term_index, 1 : 1 + len(term_levels)] = term_levels
    return table, (table[:, :-1] + table[:, 1:]) / 2


def quantize_features(
    examples: DataFrame, levels: DataFrame, n_terms: int
) -> DataFrame:
    """Round each value in `features` to its term's nearest quantization level.

    MLlib then splits halfway between levels, so raw and quantized weights fall on the same side.
    A trained model therefore does not need the levels for scoring.
    """
    (table, edges), column_index = build_quantization_table(
        levels, n_terms
    ), examples.columns.index("features")

    def quantize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_type, size, indices, values = batch["features"].flatten()
            offsets, terms, bins = _assign_bins(batch["features"], edges)
            quantized = table[terms, bins]
            arrays = [
                vector_type,
                size,
                indices,
                pa.ListArray.from_arrays(offsets, quantized, values.type),
            ]
            vectors = pa.StructArray.from_arrays(arrays, fields=batch["features"].type)
            yield batch.set_column(column_index, "features", vectors)

    return examples.mapInArrow(quantize_partition, examples.schema)


def encode_feature_cells(examples: DataFrame, edges: np.ndarray) -> DataFrame:
    """Return each example's `row_key`, `label` and `cells`, with one cell per term present.

    A cell is the flat index into `edges` of the highest edge that the term's weight exceeds.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, terms, bins = _assign_bins(batch["features"], edges)
            cells = (terms * edges.shape[1] + bins - 1)[bins > 0].astype(np.int32)
            cell_lists = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(bins > 0))[offsets], cells
            )
            yield batch.select(["row_key", "label"]).append_column("cells", cell_lists)

    return examples.mapInArrow(
        encode_partition, "row_key long, label int, cells array<int>"
    )


def stored_entries(vectors: pa.StructArray) -> tuple[np.ndarray, ...]:
    """Return the vectors' stored entries in CSR format: row offsets, term indices and weights."""
    _, _, indices, values = vectors.flatten()
    lengths = values.value_lengths().to_numpy()
    weights = values.flatten().to_numpy()
    offsets = np.append(0, lengths.cumsum())
    if not indices.null_count:
        return offsets, indices.flatten().to_numpy().astype(np.int64), weights
    # Dense vectors have no indices, so derive them from each value's position.
    terms = np.arange(len(weights)) - np.repeat(offsets[:-1], lengths)
    terms[np.repeat(np.asarray(indices.is_valid()), lengths)] = indices.flatten()
    return offsets, terms, weights


def _by_cell(
    terms: np.ndarray, cells: np.ndarray, masses: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Aggregate entries by term and cell, returning the total mass and minimum weight of each."""
    min_cell = cells.min(initial=0)
    n_cells = cells.max(initial=0) - min_cell + 1
    encoded = pa.array(terms * n_cells + (cells - min_cell)).dictionary_encode()
    keys = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    sums = np.zeros(len(keys), np.int64)
    min_weights = np.full(len(keys), np.inf)
    np.add.at(sums, indices, masses)
    np.minimum.at(min_weights, indices, weights)
    return [keys // n_cells, keys % n_cells + min_cell, sums, min_weights]


def _assign_bins(vectors: pa.StructArray, edges: np.ndarray) -> tuple[np.ndarray, ...]:
    offsets, terms, weights = stored_entries(vectors)
    return (
        offsets,
        terms,
        sum(weights > edge_by_term.take(terms) for edge_by_term in edges.T),
    )
