"""End-to-end pipeline tests on a corpus that exercises all five stages."""

import pytest

import corpus_pipeline
from hoopmill.llm.tables import read_corpus_table
from hoopmill.runtime import materialize, create_small_df
from hoopmill.sources.tables import table_path
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)

FOOTER = generate_text(900, 6)
CLEAN_DOCS = [
    (n, f"{generate_text(n, 80, lang)}\n{FOOTER}", lang)
    for n, lang in enumerate(["en", "fr"] * 6)
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    benchmark_text = generate_text(901, 30)
    rows = [
        *CLEAN_DOCS,
        CLEAN_DOCS[1],
        (None, generate_text(902, 40), None),
        (20, generate_text(903, 30_000), "en"),
    ]
    rows += [(30, None, "en"), (31, "", None), (32, "1234 !", "fr"), (35, FOOTER, "en")]
    rows += [
        (40, replace_random_words(generate_text(2, 80), 0, 1), "en"),
        (50, f"{generate_text(904, 50)} {benchmark_text}", "en"),
    ]
    docs = with_clashing_columns(
        make_documents_df(spark, rows), "row", "n_lines", "ambiguous", "item_id"
    )
    docs.write.parquet(table_path(path, "documents"))
    benchmark = create_small_df(
        spark, [{"item_id": 1, "text": benchmark_text}], "item_id bigint, text string"
    )
    benchmark.write.parquet(table_path(path, "benchmark"))
    return path


def test_each_stage_consumes_previous_stage_output(spark, folder, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def record_and_run(spark, docs, sf_dir):
            assert docs.dtypes == read_corpus_table(spark, sf_dir).dtypes
            stage_inputs.append(docs.collect())
            return stage(spark, docs, sf_dir)

        return record_and_run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    packed = corpus_pipeline.run(spark, folder).collect()

    ids_by_stage = [{row.doc_id for row in rows} for rows in stage_inputs]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{30, 31, 32}, {35}, {40}, {50}]
    stripped = stage_inputs[2]
    assert [row.doc_id for row in stripped if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in stripped)
    assert {row.doc_id for row in packed} == {*range(12), 20, None}
    assert sum(row.piece == 0 for row in packed) == 14
    assert all(
        row.offset + row.length <= 2048 and len(row.ids) == 4 * row.length
        for row in packed
    )


def test_near_duplicates_with_shared_lines_leave_one_document_and_no_fragments(
    spark, folder
):
    base_text = " \n".join(generate_text(seed, 20) for seed in range(10))
    short_unique_texts = [
        f"{generate_text(seed, 2)}\n{FOOTER}" for seed in range(100, 112)
    ]
    docs = make_documents_df(
        spark,
        [
            *(replace_random_words(base_text, seed, 1) for seed in range(30)),
            *short_unique_texts,
        ],
    )
    stripped = materialize(corpus_pipeline.drop_boilerplate_lines(spark, docs, folder))
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, stripped, folder)
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, *range(30, 42)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_produces_empty_output(spark, folder, name, stage):
    assert stage(spark, read_corpus_table(spark, folder).limit(0), folder).isEmpty()
