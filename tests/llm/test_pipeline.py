"""Test each pipeline stage, from raw documents to sequences. Low-quality texts and the API key are synthetic."""

import corpus_pipeline
from courtledger.llm.queries import read_corpus_table
from courtledger.workspace import spool
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    BENCHMARK_ITEM,
    FAKE_SECRET,
    replace_random_words,
    generate_text,
    write_corpus,
)


def test_each_stage_removes_its_target_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = [generate_text(i, 200) for i in range(100)]
    low_quality_texts = [
        generate_text(("junk", i)).replace(" ", "$$$ ") for i in range(10)
    ]
    rejects_by_stage = {
        "quality_rules": [*low_quality_texts, "too short"],
        "near_duplicates": [
            clean_texts[0],
            replace_random_words(clean_texts[1], 3, "near"),
            clean_texts[2].replace("\n", " "),
        ],
        "decontamination": [f"{generate_text('quoting')} {BENCHMARK_ITEM}"],
    }
    texts = [
        *clean_texts,
        *sum(rejects_by_stage.values(), []),
        f"{generate_text('leaky')} api_key={FAKE_SECRET} end",
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)
        ],
        labels=[(doc_id, int(doc_id < 100)) for doc_id in range(105)],
        benchmark=[(1, BENCHMARK_ITEM)],
    )

    docs_df = read_corpus_table(spark, corpus_dir, "documents")
    n_dropped = 0
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spool(stage(spark, docs_df, corpus_dir))
        n_dropped = n_dropped + len(rejects_by_stage.get(name, []))
        rows = sorted(docs_df.collect())
        assert [row.doc_id for row in rows] == [
            *range(100),
            *range(100 + n_dropped, len(texts)),
        ]
    assert [row.text for row in rows] == [
        *clean_texts,
        texts[-1].replace(FAKE_SECRET, "[SECRET]"),
    ]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, odd_corpus
):
    docs_df = read_corpus_table(spark, odd_corpus, "documents")
    affected_ids_by_stage = {
        "quality_rules": [1, 2, 3, 4, 5, 6, 7, 10, 11, None],
        "near_duplicates": [6, 13, 13, 14, None],
        "decontamination": [5, 6, 7, 12],
        "secret_masking": [8],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spool(stage(spark, docs_df, odd_corpus))
        assert output_df.dtypes == docs_df.dtypes
        assert_same_rows(
            docs_df.exceptAll(output_df).select("doc_id"),
            zip(affected_ids_by_stage[name]),
        )
        assert_same_rows(
            output_df.select(CLASHING_COLUMNS).distinct(),
            [["mine"] * len(CLASHING_COLUMNS)],
        )


def test_full_pipeline_packs_documents_that_pass_all_stages(
    spark, odd_corpus, empty_corpus
):
    segments_df = corpus_pipeline.run(spark, odd_corpus)
    doc_ids_df = segments_df.filter("start = 0").select("doc_id")
    assert_same_rows(doc_ids_df, zip([8, 9, 13, 15, 15, None, -(2**63)]))
    empty_df = corpus_pipeline.run(spark, empty_corpus)
    assert empty_df.collect() == [] and empty_df.dtypes == segments_df.dtypes
