"""Test tokenization and sequence packing against direct tokenizer output and an exact round trip."""

import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sortroom.common.frames import create_local_dataframe
from sortroom.llm import queries, tokens
from sortroom.llm.grouping_ga import Island
from sortroom.llm.packing import EvolutionConfig, assemble_sequences, pack
from sortroom.llm.tokens import tokenize_and_chunk
from tests.helpers import settings
from tests.llm.helpers import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
    count_by_columns,
)

# With a capacity of 10, best-fit decreasing uses 14 bins, while the optimum is 12.
HARD_TO_PACK_LENGTHS = [4] * 12 + [3] * 24


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_expected_chunks(rows, max_tokens, tokenizer_file=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    for doc_id, text, *_ in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), max_tokens)):
            chunk = token_ids[start : start + max_tokens]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_sequences(rows, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_report_packs_expected_chunks_near_optimally(spark, data_dir, corpus):
    rows = queries.packed_pieces(spark, data_dir).collect()
    chunks = generate_expected_chunks(
        [(row["doc_id"], row["text"]) for row in corpus], 2048
    )
    assert Counter(row[:5] for row in rows) == Counter(
        (*c[:4], zlib.crc32(c[4])) for c in chunks
    )
    assert (
        count_sequences(rows, 2048)
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_full_text_tokenization(spark, monkeypatch, name, by_word):
    texts = ["It 's it's'll  x\u00a0y\x1cz\x85", "e \u0301e\u0301 ΟΔΟΣ 2024"]
    texts.append("a<|endoftext|> <|ENDOFTEXT|>")
    texts.append("ÉTÉ!! Dogs' (Cats). a×b. İ, ǅ... x_ A<|endoftext|>. ß<|")
    rows = list(enumerate([*texts, *(generate_text(n % 3, 50 * n) for n in range(12))]))
    monkeypatch.setattr(tokens, "MAX_CACHED_BYTES", 3000)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        docs = make_documents(spark, rows).coalesce(1)
        chunks_df = tokenize_and_chunk(
            docs, get_tokenizer_path(name), 64, by_word=by_word
        )
        assert count_by_columns(chunks_df, "*") == Counter(
            generate_expected_chunks(rows, 64, name)
        )


def test_crossover_inherits_whole_bins_and_assigns_every_item_once():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 60, 200)
    island = Island(lengths, 100, rng)
    receiver, donor = island.founders(2)

    def get_bins(packing):
        return {
            tuple(np.flatnonzero(packing == bin_id))
            for bin_id in range(packing.max() + 1)
        }

    for _ in range(20):
        child = island.cross(receiver, donor)
        assert child.min() == 0 and 0 < np.bincount(child, lengths).min()
        assert np.bincount(child, lengths).max() <= 100
        assert get_bins(child) & get_bins(donor) and get_bins(child) & get_bins(
            receiver
        )


def test_genetic_algorithm_outperforms_best_fit_decreasing(spark):
    (best_fit,) = Island(
        np.array(HARD_TO_PACK_LENGTHS), 10, np.random.default_rng(0)
    ).founders(1)
    assert best_fit.max() + 1 == 14
    chunks_df = create_local_dataframe(
        spark, [(length,) for length in HARD_TO_PACK_LENGTHS], "length int"
    ).coalesce(1)
    assert count_sequences(pack(chunks_df, 10).collect(), 10) == 12


def test_hard_to_pack_shard_converges_to_near_optimal_packing(spark):
    lengths = HARD_TO_PACK_LENGTHS * 100
    chunks_df = create_local_dataframe(
        spark, [(length,) for length in lengths], "length int"
    ).coalesce(1)
    assert (
        count_sequences(pack(chunks_df, 10).collect(), 10) <= 1.005 * sum(lengths) / 10
    )


def test_lower_bound_does_not_exceed_optimal_bin_count():
    def brute_force_min_bins(lengths, loads):
        if not lengths:
            return len(loads)
        first, *rest = lengths
        feasible_bins = (i for i, load in enumerate(loads) if load + first <= 10)
        choices = [
            [*loads[:i], loads[i] + first, *loads[i + 1 :]] for i in feasible_bins
        ]
        return min(
            brute_force_min_bins(rest, choice) for choice in [*choices, [*loads, first]]
        )

    rng = np.random.default_rng(0)
    for lengths in rng.integers(1, 10, (200, 7)):
        bound = Island(lengths, 10, rng).lower_bound
        assert (
            math.ceil(lengths.sum() / 10)
            <= bound
            <= brute_force_min_bins(list(lengths), [])
        )
    assert Island(np.array([7, 7, 7, 4, 4]), 10, rng).lower_bound == 4


def test_sharded_packing_handles_duplicate_rows_and_column_name_collisions(spark):
    rows = [(length, "mine", "mine", -1) for length in [10, 7, 3, 5] * 150]
    chunks_df = create_local_dataframe(
        spark, rows, "length long, shard string, piece_no string, offset int"
    )
    packed_rows = pack(
        chunks_df, 10, EvolutionConfig(shard_pieces=150, n_epochs=2)
    ).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(row[:3] for row in rows)
    assert 375 <= count_sequences(packed_rows, 10) < 390


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(create_local_dataframe(spark, [(5,), (length,)], "length long"), 10)


def test_edge_case_rows_round_trip_through_packing(spark):
    packed_df = pack(
        tokenize_and_chunk(
            make_edge_case_documents(spark), get_tokenizer_path(), 512, by_word=True
        ),
        512,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked = Counter(
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in packed_df.collect()
    )
    assert unpacked == Counter(generate_expected_chunks(make_edge_case_rows(), 512))


def test_handles_empty_input(spark):
    assert (
        pack(queries.training_pieces(make_documents(spark, [])), 2048).collect() == []
    )
