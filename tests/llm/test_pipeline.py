"""Tests for the corpus pipeline: per-stage output and recovery from task failures."""

from collections import Counter

import corpus_pipeline
from tablewarden.runtime.scratch import materialize
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import inject_task_failures, collect_sorted, list_scratch_tables


def test_each_stage_removes_only_targeted_content(spark):
    clean_texts = {doc_id: prose(doc_id, 900) for doc_id in range(12)}
    passage = prose("passage", 60)
    dirty_texts = {
        20: "1234 !!",
        21: clean_texts[0],
        22: clean_texts[1] + " ka",
        23: f"first: {passage}",
        24: f"{prose(24, 200)}|{passage}",
    }
    rows = [
        (doc_id, text, "aa", f"source{doc_id % 3}")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    stage_outputs = []
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        docs_df, input_df = materialize(stage(spark, docs_df, "")), docs_df
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(collect_sorted(docs_df, "doc_id", "text"))
    lang_filtered, doc_deduped, passage_deduped, mixed = stage_outputs

    assert lang_filtered == [row[:2] for row in rows if row[0] != 20]
    assert doc_deduped == [row for row in lang_filtered if row[0] not in (21, 22)]
    assert passage_deduped == [*doc_deduped[:-1], (24, f"{prose(24, 200)}|")]
    assert set(mixed) <= set(passage_deduped) and set(Counter(mixed).values()) == {1, 2}
    packed_df = corpus_pipeline.pack_sequences(
        spark, inject_task_failures(docs_df.drop("dotted.name")), ""
    )
    assert collect_sorted(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in mixed
    ]


def test_drops_foreign_text_even_when_labelled_and_duplicated(spark):
    # The foreign-language texts and gibberish are synthetic test data.
    alphabets = [
        "да ни ко ру ве".split(),
        "字文語言中国",
        "kää yks ja hyv ssä".split(),
        "abcdefghijklmnopqrstuvwxyz",
    ]
    foreign_texts = [
        prose(1, 300, alphabet)
        for alphabet in [*alphabets, "0123456789abcdef", "kalominupe"]
    ]
    clean_rows = [(prose(i, 1 + i * 5), "aa") for i in range(60)]
    clean_rows += [
        (prose("unlabelled", 50), None),
        (prose("rare", 50, "αλ βη γο δυ".split()), "bb"),
    ]
    labelled_rows = clean_rows + [
        (text + suffix, "aa")
        for text in foreign_texts
        for suffix in ("", "", " 1", " 2!")
    ]
    docs_df = documents(
        spark, [(doc_id, *row) for doc_id, row in enumerate(labelled_rows)]
    )
    assert collect_sorted(
        corpus_pipeline.identify_language(spark, docs_df, ""), "doc_id"
    ) == [(doc_id,) for doc_id in range(len(clean_rows))]


def test_handles_edge_case_rows_and_drops_intermediate_tables(spark, tmp_path):
    documents(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tables_before = list_scratch_tables(spark)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        {-4}
        <= {doc_id for (doc_id,) in collect_sorted(packed_df, "doc_id")}
        <= {-5, -4, -3, -2}
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
