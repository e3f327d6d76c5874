from collections import Counter

import pytest

import corpus_pipeline
from pairfold.llm.queries import RANK_FILE
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    load_tiktoken_encoding,
)
from tests.llm.test_secret_scan import reference_spans
from tests.support import to_multiset, connect_duckdb

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_output_reflects_every_stage(spark, tmp_path):
    clean_rows = [
        (i, generate_text(200, i), "en", "hot" if i < 40 else f"small {i % 2}")
        for i in range(56)
    ]
    # The low-quality text, email address and password are synthetic.
    dirty_rows = [
        (100, " | ".join(generate_text(200, 100).split()), "en", "small 0"),
        (101, "too short", "en", "small 0"),
        (102, clean_rows[50][1], "en", "small 0"),
        (103, clean_rows[51][1] + " one more", "en", "small 0"),
        (
            104,
            generate_text(200, 104) + " write to kim@example.org, token=Tr0ub4dor-n-3",
            "en",
            "small 0",
        ),
    ]
    make_documents_df(spark, clean_rows + dirty_rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = corpus_pipeline.run(spark, str(tmp_path)).orderBy("position").collect()
    texts = {
        row.doc_id: load_tiktoken_encoding(RANK_FILE).decode(row.ids) for row in rows
    }

    assert [row.position for row in rows] == list(range(len(rows)))
    assert all(row.round_trips and row.n_tokens == len(row.ids) for row in rows)
    assert {doc_id for doc_id in texts if doc_id >= 40} == {*range(40, 56), 104}
    assert texts.pop(104).endswith(" write to [EMAIL], [ASSIGN]")
    assert all(text == clean_rows[doc_id][1] for doc_id, text in texts.items())
    assert 20 <= Counter(row.source for row in rows)["hot"] <= 24
    assert len({row.source for row in rows[:20]}) == 3


@pytest.mark.parametrize(
    "name, n_rows",
    [("quality", 2), ("near_dedup", 14), ("pii", 15), ("mix", 15), ("bpe", 15)],
)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, name, n_rows):
    rows = [(*row, None, None) for row in make_edge_case_rows()]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows), "kept", "spans", "ids", "position"
    )
    result_df = STAGES[name](spark, docs_df, "").cache()
    assert result_df.count() == n_rows
    if name == "bpe":
        expected = [(position, True) for position in range(n_rows)]
        assert to_multiset(result_df.select("position", "round_trips")) == to_multiset(
            expected
        )
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert_conflicting_columns_preserved(result_df)


def test_training_tokens_contain_no_credentials(spark, medium_data):
    texts = dict(
        connect_duckdb(medium_data).sql("SELECT doc_id, text FROM documents").fetchall()
    )
    rows = corpus_pipeline.run(spark, medium_data).collect()
    assert sum(bool(reference_spans(texts[row.doc_id])) for row in rows) > 5
    assert not any(
        reference_spans(load_tiktoken_encoding(RANK_FILE).decode(row.ids))
        for row in rows
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
