import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when
from tokenizers import Tokenizer

from plumeline.llm import queries
from plumeline.llm.corpus import read_documents, resolve_tokenizer_path
from plumeline.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack,
    pack_shard,
    pack_sum_of_squares,
)
from tests.llm.documents import to_multiset, documents, make_edge_case_documents


def reference_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def get_sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that its chunks are contiguous and fit within `capacity`."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: (row.offset, row.length)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_each_placement_minimizes_sum_of_squares():
    def sum_of_squares(gaps):
        return sum(count**2 for gap, count in Counter(gaps).items() if 0 < gap < 20)

    lengths = np.random.default_rng(0).integers(1, 21, 400)
    gaps = [20] * len(lengths)
    for length, bin_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 20)):
        candidate_bins = {
            gap: i for i, gap in enumerate(gaps) if gap >= length
        }.values()
        min_cost = min(
            sum_of_squares([*gaps[:i], gaps[i] - length, *gaps[i + 1 :]])
            for i in candidate_bins
        )
        assert offset == 20 - gaps[bin_id]
        gaps[bin_id] -= length
        assert gaps[bin_id] >= 0 and sum_of_squares(gaps) == min_cost


def test_packing_is_near_optimal_on_sample_corpus(spark, sample_dir):
    packed_df = queries.sum_of_squares_packing(spark, sample_dir)
    rows = read_documents(spark, sample_dir).select("doc_id", "text").collect()
    expected = Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_pieces(rows, 2048)
    )
    assert (
        to_multiset(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = get_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths) / 2048 + 2


def test_chunks_packs_and_assembles_edge_case_documents(spark):
    rows = make_edge_case_documents()
    docs = documents(spark, rows, ["length", "offset", "piece"])
    packed_df = pack(
        tokenize_and_chunk(
            docs, resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE), 512
        ),
        512,
        shard_size=200,
    )
    assert to_multiset(
        packed_df, "doc_id", "piece", "start", "length", "ids"
    ) == Counter(reference_pieces(rows, 512))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(row.ids) // 4 for row in sequences.values()) == sorted(
        get_sequence_lengths(packed_df, 512)
    )
    for row in packed_df.collect():
        assert sequences[row.sequence_id].ids[4 * row.offset :].startswith(row.ids)


def test_skewed_lengths_are_balanced_across_shards(spark):
    length = when(col("id") % 3 == 0, 37).otherwise(pmod(F.hash("id"), lit(60)) + 1)
    chunks_df = spark.range(6000).withColumns(
        {"length": length, "sequence_id": lit("extra"), "_row": lit("extra")}
    )
    packed_df = pack(chunks_df, 100, shard_size=1000)
    sequence_lengths = get_sequence_lengths(packed_df, 100)
    wasted_per_shard = (len(sequence_lengths) - sum(sequence_lengths) / 100) / 6
    assert wasted_per_shard <= 4
    assert (
        packed_df.groupBy(col("sequence_id") % 6).count().agg(F.max("count")).first()[0]
        < 1200
    )
    assert to_multiset(packed_df, "_row") == {("extra",): 6000}


def test_handles_empty_input_and_null_lengths_and_rejects_oversized_chunks(spark):
    assert (
        pack(
            tokenize_and_chunk(
                documents(spark, []),
                resolve_tokenizer_path(queries.WORD_TOKENIZER_FILE),
            )
        ).collect()
        == []
    )
    assert to_multiset(
        pack(spark.createDataFrame([(None,), (0,)], "length long")),
        "sequence_id",
        "offset",
    ) == {(0, 0): 2}
    with pytest.raises(ValueError, match="between 0 and 10"):
        pack_shard(np.array([11, 3]), 10)
