"""Pipeline tests on a synthetic corpus with a test case for every stage. A nonsense word represents toxic content."""

import pyarrow as pa
import pytest

import corpus_pipeline
from lotlake.llm.bpe import Vocabulary
from tests.llm.corpora import keeps_extra_columns, generate_text, table
from tests.support import assert_rows_equal, create_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, n_chars bigint"
BANNER = "Subscribe to our newsletter"
QUESTION = generate_text(500, 12)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 60) for doc_id in range(60)} | {
    60: None,
    61: "",
    62: generate_text(62, 20_000),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    toxic_texts = {
        doc_id: f"{generate_text(doc_id, 60)} snarf snarf" for doc_id in range(100, 115)
    }
    texts = (
        CLEAN_TEXTS
        | toxic_texts
        | {doc_id: f"{BANNER}\n{CLEAN_TEXTS[doc_id]}" for doc_id in range(5)}
    )
    texts |= {
        200: BANNER,
        201: CLEAN_TEXTS[0],
        202: f"{CLEAN_TEXTS[7]} extra",
        203: f"{generate_text(203, 60)} {QUESTION.upper()}",
    }
    texts |= {doc_id: CLEAN_TEXTS[11] for doc_id in range(300, 305)}
    rows = [
        (doc_id, text, f"site{doc_id % 5}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    tables = {
        "documents": table(spark, DOCUMENT_SCHEMA, [*rows, rows[9]]),
        "labels": create_df(
            spark,
            "doc_id bigint, toxic int",
            [(doc_id, int(doc_id in toxic_texts)) for doc_id in range(112)],
        ),
        "benchmark": create_df(spark, "item_id bigint, text string", [(1, QUESTION)]),
    }
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_tokenizes_exactly_the_clean_documents(spark, folder):
    doc_ids, token_ids, is_lossless = zip(
        *collect_sorted_rows(corpus_pipeline.run(spark, folder).drop("n_tokens"))
    )
    texts = Vocabulary.from_file().decode(pa.array(token_ids)).to_pylist()
    assert list(zip(doc_ids, texts)) == [
        (doc_id, text or "") for doc_id, text in CLEAN_TEXTS.items()
    ]
    assert all(is_lossless)


def test_strip_boilerplate_updates_length_and_preserves_other_columns(spark, folder):
    rows = [
        (None, f"kept {site}\n{BANNER}", f"site{site}", 99, "mine") for site in range(5)
    ]
    docs_df = table(
        spark,
        f"{DOCUMENT_SCHEMA}, n_removed_lines string",
        [*rows, (1, None, None, None, "mine")],
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, folder)
    assert_rows_equal(
        stripped_df.select("n_chars", "n_removed_lines"),
        [*[(6, "mine")] * 5, (None, "mine")],
    )
    assert keeps_extra_columns(stripped_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_preserves_schema_unless_last(
    spark, folder, name, stage
):
    docs_df = table(spark, DOCUMENT_SCHEMA, [])
    result_df = stage(spark, docs_df, folder)
    assert result_df.collect() == []
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
