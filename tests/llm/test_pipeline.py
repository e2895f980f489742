"""Tests that each pipeline stage applies its changes and leaves clean documents unmodified."""

import pytest

import corpus_pipeline
from linernotes.llm.staging import settle
from linernotes.llm.tables import read_table
from tests.helpers import to_multiset
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)

CLEAN_DOCS = {n: generate_text(n, 150) for n in range(40)}
DUPLICATE_PASSAGE = " ".join(CLEAN_DOCS[2].split()[20:80])
# The credential below is fake.
INJECTED_DOCS = {
    50: "too short",
    51: "!!! ".join(generate_text("junk", 150).upper().split()),
    52: CLEAN_DOCS[0],
    53: replace_random_words(CLEAN_DOCS[1], 1, 2),
    54: f"{generate_text('before', 70)}\nstart {DUPLICATE_PASSAGE} finish {generate_text('after', 70)}",
    55: DUPLICATE_PASSAGE,
    56: f"{generate_text('leak', 200)} token=Wd8Hn4Bc6Ys1Fg5",
}


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    docs = [
        (n, text, "xx", f"site{n % 3}", len(text))
        for n, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    labels = [(n, 1, 0) for n in range(0, 40, 2)]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=docs, labels=labels
    )


def iter_stage_results(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs_df = settle(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_changes_only_targeted_documents(spark, planted_dir, ids_of):
    docs_df = read_table(spark, planted_dir, "documents")
    expected_changes = [
        {50: None, 51: None},
        {52: None, 53: None},
        {54: INJECTED_DOCS[54].replace(f"{DUPLICATE_PASSAGE} ", ""), 55: None},
        {56: INJECTED_DOCS[56].replace("Wd8Hn4Bc6Ys1Fg5", "[REDACTED]")},
    ]
    *stage_dfs, packed_df = iter_stage_results(spark, docs_df, planted_dir)
    expected_texts = CLEAN_DOCS | INJECTED_DOCS
    for stage_df, changes in zip(stage_dfs, expected_changes, strict=True):
        expected_texts = {
            n: text for n, text in (expected_texts | changes).items() if text
        }
        assert stage_df.schema == docs_df.schema
        assert to_multiset(stage_df) == to_multiset(
            (n, t, "xx", f"site{n % 3}", len(t)) for n, t in expected_texts.items()
        )
    assert dict(packed_df.select("doc_id", "ids").collect()) == {
        n: [*ids_of(text), 0] for n, text in expected_texts.items()
    }


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, empty_corpus, tmp_path, stage
):
    rows = [
        *((n % 4 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)),
        (9, CLEAN_DOCS[9]),
    ]
    source_df = read_table(spark, write_corpus(tmp_path, documents=rows), "documents")
    docs_df = with_conflicting_columns(
        source_df, "kept", "n_words", "n_removed", "document_key", "row.text"
    )
    result_df = stage(spark, docs_df, empty_corpus)
    assert result_df.dtypes == docs_df.dtypes
    actual = to_multiset(result_df)
    assert actual <= to_multiset(docs_df) and any(row[0] == 9 for row in actual)


def test_full_pipeline_packs_subset_of_input_documents(spark, any_corpus):
    packed_rows = corpus_pipeline.run_pipeline(spark, any_corpus).collect()
    doc_ids = {
        row.doc_id for row in read_table(spark, any_corpus, "documents").collect()
    }
    assert {row.doc_id for row in packed_rows} <= doc_ids and bool(packed_rows) == bool(
        doc_ids
    )
    assert all(row.offset + len(row.ids) <= 2048 for row in packed_rows)
