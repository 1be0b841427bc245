"""Test token counting and sequence packing against the ``tokenizers`` library."""

import random
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    documents,
    sort_rows,
    generate_random_words,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.packing import assemble_sequences, best_fit_decreasing, pack_documents
from viewlake.llm.pre_tokens import CachedTokenizer, resolve_tokenizer_path
from viewlake.llm.token_counts import count_tokens, find_frequent_pre_tokens

TOKENIZER_FILES = [queries.PACKING_TOKENIZER, queries.COUNTING_TOKENIZER]


def encode_with_reference_tokenizer(
    tokenizer_file: str, texts: list
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    return with_edge_case_rows(
        [
            " ".join(generate_random_words(count, rng))
            for count in [*range(1, 60), 100_000]
        ]
    )


@pytest.mark.parametrize("vocabulary", TOKENIZER_FILES)
def test_tokenizer_with_small_cache_matches_reference_on_mixed_whitespace(vocabulary):
    rng = random.Random(2)
    fragments = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\u1680\u2003\u2028\u3000   aB1'é\u0301.—東Σ",
        "'s",
        "<|endoftext|>",
    ]
    tokenizer = CachedTokenizer(resolve_tokenizer_path(vocabulary), cache_entries=300)
    for _ in range(60):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(30)
        ]
        ids, offsets = tokenizer.encode(pa.array(texts))
        assert [
            text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
        ] == encode_with_reference_tokenizer(vocabulary, texts)


@pytest.mark.parametrize("vocabulary", TOKENIZER_FILES)
def test_token_counts_are_exact_across_lookup_tiers(spark, rows, vocabulary):
    counts_df = count_tokens(
        documents(spark, rows),
        resolve_tokenizer_path(vocabulary),
        table_entries=500,
        cache_entries=1000,
    )
    expected_ids = encode_with_reference_tokenizer(
        vocabulary, [text for _, text in rows]
    )
    assert collect_sorted_rows(counts_df) == sort_rows(
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, expected_ids)
    )
    assert "Exchange" not in get_physical_plan(counts_df)


@pytest.mark.parametrize(("entries", "fan_in"), [(10_000, 16), (40, 2)])
def test_finds_frequent_pre_tokens_across_partitions(spark, entries, fan_in):
    rng = random.Random(3)
    words_by_doc = [
        [f" w{int(rng.paretovariate(0.5))}" for _ in range(5)] for _ in range(20_000)
    ] + [[" local"] * 9000]
    docs_df = documents(spark, list(enumerate(map("".join, words_by_doc)))).repartition(
        7
    )
    frequent = find_frequent_pre_tokens(docs_df, entries, fan_in)
    exact_counts = Counter(word for words in words_by_doc for word in words)
    estimated_counts = dict(
        zip(frequent["pre_token"].to_pylist(), frequent["count"].to_pylist())
    )
    max_undercount = (
        exact_counts.total() // (entries + 1) if len(exact_counts) > entries else 0
    )
    assert " local" in estimated_counts and len(estimated_counts) <= entries
    assert all(
        count - max_undercount <= estimated_counts.get(word, 1) <= count
        for word, count in exact_counts.items()
    )


def test_pre_token_table_is_reusable_across_corpora(spark):
    frequent = find_frequent_pre_tokens(
        documents(spark, [(1, "x unheard unheard unheard")])
    )
    text = "an unheard-of unheard tale"
    tokenizer_file = queries.COUNTING_TOKENIZER
    counts_df = count_tokens(
        documents(spark, [(1, text)]),
        resolve_tokenizer_path(tokenizer_file),
        frequent=frequent,
    )
    assert collect_sorted_rows(counts_df) == [
        (1, len(text), len(*encode_with_reference_tokenizer(tokenizer_file, [text])))
    ]


def test_token_counts_are_zero_when_all_texts_are_null_or_empty(spark):
    counts_df = count_tokens(
        documents(spark, [(1, None), (2, "")]),
        resolve_tokenizer_path(queries.COUNTING_TOKENIZER),
    )
    assert collect_sorted_rows(counts_df) == [(1, 0, 0), (2, 0, 0)]


def test_token_counts_match_reference_on_sample_corpus(spark, data_root):
    docs = pq.read_table(f"{data_root}/sf0.001/documents.parquet").sort_by("doc_id")
    expected = [
        len(ids)
        for ids in encode_with_reference_tokenizer(
            queries.COUNTING_TOKENIZER, docs["text"].to_pylist()
        )
    ]
    counts = collect_sorted_rows(
        queries.token_counts(spark, f"{data_root}/sf0.001"),
        "doc_id",
        "n_tokens",
        "over_limit",
    )
    assert [row[1:] for row in counts] == [(count, count > 2048) for count in expected]


@pytest.mark.parametrize("capacity", [1, 16, 37])
def test_best_fit_decreasing_selects_fullest_bin_that_fits(capacity):
    lengths = np.random.default_rng(capacity).integers(1, capacity + 1, 400)
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    fill_by_bin = {}
    for i in np.argsort(-lengths, kind="stable"):
        best_fill = max(
            (fill for fill in fill_by_bin.values() if fill + lengths[i] <= capacity),
            default=0,
        )
        assert offsets[i] == fill_by_bin.get(bin_ids[i], 0) == best_fill
        fill_by_bin[bin_ids[i]] = best_fill + lengths[i]


def test_packed_sequences_contain_every_token_exactly_once(spark, rows):
    tokenizer_path = resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    pieces_df = pack_documents(
        documents(spark, rows),
        tokenizer_path,
        end_id=1,
        sequence_tokens=64,
        pool_tokens=1000,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(pieces_df, pad_id=7, sequence_tokens=64).collect()
    }

    unpacked_pieces = []
    for sequence_id, sequence_pieces in groupby(
        pieces_df.orderBy("sequence_id", "offset").collect(),
        lambda row: row.sequence_id,
    ):
        ids, end = np.frombuffer(sequences[sequence_id].ids, "<u4").tolist(), 0
        for piece, length in zip(
            sequence_pieces, sequences[sequence_id].piece_lengths, strict=True
        ):
            assert (piece.offset, piece.length) == (end, length)
            end += length
            unpacked_pieces.append(
                (piece.doc_id, piece.doc_tokens, piece.start, ids[piece.offset : end])
            )
        assert ids[end:] == [7] * (64 - end)

    expected_ids = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(
            queries.PACKING_TOKENIZER, [text for _, text in rows]
        )
    ]
    assert sort_rows(unpacked_pieces) == sort_rows(
        (doc_id, len(ids), start, ids[start : start + 64])
        for (doc_id, _), ids in zip(rows, expected_ids)
        for start in range(0, len(ids), 64)
    )


def test_packs_sample_corpus_with_under_one_percent_padding(spark, data_root):
    pieces = queries.packed_pieces(spark, f"{data_root}/sf0.01").collect()
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
    docs = pq.read_table(f"{data_root}/sf0.01/documents.parquet")
    ids_by_doc = dict(
        zip(
            docs["doc_id"].to_pylist(),
            encode_with_reference_tokenizer(
                queries.PACKING_TOKENIZER, docs["text"].to_pylist()
            ),
        )
    )
    for piece in pieces:
        expected_ids = [*ids_by_doc[piece.doc_id], 1][
            piece.start : piece.start + piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
