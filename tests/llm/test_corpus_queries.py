"""Test the named queries against their reference SQL and on empty tables, and the pipeline end to end."""

import random

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMN_NAMES, sort_rows, generate_random_words
from tests.support import make_df, collect_sorted_rows
from viewlake.llm import queries
from viewlake.llm.pre_tokens import resolve_tokenizer_path
from viewlake.llm.tasks import materialize

QUERIES_WITH_SQL = [
    queries.repeated_passage_digests,
    queries.texts_without_repeated_lines,
    queries.near_duplicate_classes,
]
QUERIES_WITHOUT_SQL = [
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.page_texts,
    queries.near_duplicate_embeddings,
    queries.token_counts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_root, query):
    sf_dir = f"{data_root}/sf0.01"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'")
    expected = connection.sql(queries.statement(query.__name__))
    result_df = query(spark, sf_dir)
    assert result_df.columns == expected.columns
    assert collect_sorted_rows(result_df) == sort_rows(expected.fetchall())


@pytest.mark.parametrize("query", QUERIES_WITH_SQL + QUERIES_WITHOUT_SQL)
def test_query_returns_no_rows_for_empty_tables(spark, data_root, tmp_path, query):
    for table in ("documents", "labels", "benchmark", "pages", "embeddings"):
        schema = pq.read_schema(f"{data_root}/sf0.001/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(13)

    def random_line(num_words: int = 12) -> str:
        return " ".join(generate_random_words(num_words, rng, 900))

    footer = "\n".join(random_line() for _ in range(3))
    benchmark_item = random_line(30)
    original = random_line(200)
    # "grobnik" and "snarfle" are synthetic toxic terms.
    texts = {
        doc_id: random_line(40) + " grobnik snarfle" * (doc_id < 40)
        for doc_id in range(160)
    }
    texts |= {
        200: f"{random_line()}\n{footer}",
        201: f"own line\n{footer}",
        202: footer,
        300: original,
        301: f"{original} x",
    }
    texts |= {
        400: f"{random_line()} {benchmark_item}",
        500: None,
        501: "",
        502: random_line(110_000),
        None: random_line(),
    }
    rows = [
        (doc_id, text, None, text and len(text) or 0)
        for doc_id, text in [*texts.items(), (50, texts[50])]
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, lang string, n_chars bigint", rows
    )
    docs = docs.selectExpr(
        "*", *(f"doc_id AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )
    tables = {
        "labels": make_df(
            spark,
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id < 40)) for doc_id in range(10, 150)],
        ),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, benchmark_item)]
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    expected_ids = [row[0] for row in rows]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [range(40), [202], [50, 301], [400]], strict=True
    ):
        filtered_df = materialize(stage(spark, docs, str(tmp_path)))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert filtered_df.dtypes == docs.dtypes
        assert collect_sorted_rows(filtered_df, "doc_id", "doc_key") == sort_rows(
            zip(expected_ids, expected_ids)
        ), name
        docs = filtered_df

    assert collect_sorted_rows(docs.filter("doc_id = 201"), "text", "n_chars") == [
        ("own line", 8)
    ]
    packed = dict.fromkeys(expected_ids, b"")
    for doc_id, _, segment in collect_sorted_rows(
        pack(spark, docs, str(tmp_path)), "doc_id", "start", "ids"
    ):
        packed[doc_id] += segment
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for doc_id, token_bytes in packed.items()
    }
    assert decoded == {doc_id: texts[doc_id] or "" for doc_id in expected_ids} | {
        201: "own line"
    }
