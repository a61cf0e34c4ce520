import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardsift.sources.literals import create_literal_df
from cardsift.sources.scratch import materialize_as_parquet
from cardsift.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    LABELS_SCHEMA,
    make_documents_df,
    replace_words,
    make_labelled_corpus,
    make_edge_case_rows,
    generate_text,
)

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
ORIGINAL = generate_text(1, 160)
PASSAGE = generate_text(2, 55)
ITEM = generate_text(3, 20)
INJECTED_DOCS = {
    300: ORIGINAL,
    301: ORIGINAL,
    302: replace_words(ORIGINAL, [80]),
    303: f"{generate_text(4, 70)} {PASSAGE}",
    304: f"{PASSAGE} {generate_text(5, 70)}",
    305: f"{generate_text(6, 50)} {ITEM} {generate_text(7, 50)}",
}


def write_tables(spark, folder, rows, labels):
    rows = [
        (*row, ["en", None][i % 2], ["a", "b", None][i % 3], len(row[1] or ""))
        for i, row in enumerate(rows)
    ]
    tables = {
        "documents": make_documents_df(spark, rows, EXTRA_COLUMNS_DDL),
        "labels": create_literal_df(spark, labels, LABELS_SCHEMA),
        "benchmark": create_literal_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(folder, name))
    return tables["documents"]


def test_each_stage_produces_expected_output_with_edge_case_rows(
    spark, folder, word_tokenizer
):
    rows, labels = make_labelled_corpus(160)
    edge_case_labels = [(doc_id, 1, 0) for doc_id, _ in make_edge_case_rows()]
    docs = write_tables(
        spark,
        folder,
        [*rows, *INJECTED_DOCS.items(), *make_edge_case_rows()],
        labels + edge_case_labels,
    )
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    edge_case_df = docs.filter("doc_id IS NULL OR doc_id >= 9000")
    removed_ids = []
    for _, stage in cleaning_stages:
        input_df = docs.filter("doc_id < 9000").union(edge_case_df)
        docs = materialize_as_parquet(stage(spark, input_df, folder))
        assert docs.dtypes == input_df.dtypes
        removed_ids.append(
            sorted(
                row.doc_id
                for row in input_df.select("doc_id")
                .exceptAll(docs.select("doc_id"))
                .collect()
            )
        )

    assert [key for key in removed_ids[0] if key < 9000] == [
        key for key, quality, toxic in labels if toxic or not quality
    ]
    assert removed_ids[1:] == [[301, 302, 9020], [], [305]]
    retained_rows = docs.select("doc_id", "text", "n_chars").collect()
    assert {
        (303, INJECTED_DOCS[303], len(INJECTED_DOCS[303])),
        (304, generate_text(5, 70), len(generate_text(5, 70))),
    } <= set(map(tuple, retained_rows))
    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = [
        (row.doc_id, tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in retained_rows
    ]
    assert_same_rows(
        encode(spark, docs, folder).select("doc_id", "token_ids"), expected
    )


@pytest.mark.parametrize(
    ("rows", "kept"), [([], []), (list(INJECTED_DOCS.items()), [300, 303, 304])]
)
def test_pipeline_runs_end_to_end(spark, folder, rows, kept):
    write_tables(spark, folder, rows, [])
    assert (
        sorted(row.doc_id for row in corpus_pipeline.run(spark, folder).collect())
        == kept
    )
