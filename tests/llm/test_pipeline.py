from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
    split_into_words,
)
from tests.llm.test_exact_dedup import brute_force_exact_duplicates as exact_verdicts
from tests.llm.test_jaccard import brute_force_near_duplicates as near_verdicts
from tests.support import collect_sorted_rows
from tillhouse.llm.queries import read_table
from tillhouse.operators.frames import literal_rows
from tillhouse.sources.folders import materialise


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    documents_df = read_table(spark, corpus_dir, "documents")
    edge_case_rows = [
        (5000 + i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]
    stage_df = input_df = with_conflicting_columns(
        documents_df.union(
            literal_rows(spark, edge_case_rows, documents_df.schema.toDDL())
        )
    )
    outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialise(stage(spark, stage_df, corpus_dir))
        assert stage_df.dtypes == input_df.dtypes
        outputs[name] = collect_sorted_rows(stage_df, "doc_id", "text")

    retained_docs = dict(outputs["toxicity"])
    confusion_matrix = Counter(
        (row.toxic, row.doc_id in retained_docs)
        for row in read_table(spark, corpus_dir, "labels").collect()
    )
    assert (
        confusion_matrix[0, False] <= 0.01 * confusion_matrix[0, True]
        and confusion_matrix[1, False] > 2 * confusion_matrix[1, True]
    )
    canonical_ids = {
        doc_id
        for doc_id, _, _, is_kept, _ in exact_verdicts(outputs["toxicity"])
        if is_kept
    }
    assert [doc_id for doc_id, _ in outputs["exact_dedup"]] == sorted(canonical_ids)
    cluster_assignments = near_verdicts([text for _, text in outputs["exact_dedup"]])
    assert outputs["near_dedup"] == [
        outputs["exact_dedup"][i]
        for i, _, cluster_id in cluster_assignments
        if i == cluster_id
    ]
    words_before, words_after = (
        sum(len(split_into_words(text)) for _, text in outputs[name])
        for name in ("near_dedup", "mixing")
    )
    assert (
        set(outputs["mixing"]) < set(outputs["near_dedup"])
        and abs(words_after - words_before) < 0.1 * words_before
    )

    packed_df = corpus_pipeline.packing(spark, stage_df, corpus_dir)
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in outputs["mixing"]
    ]


def test_empty_tables_produce_empty_manifest(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    manifest_df = corpus_pipeline.run(spark, str(tmp_path))
    assert manifest_df.collect() == [] and manifest_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
