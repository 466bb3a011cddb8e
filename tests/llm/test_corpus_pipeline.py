from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from hearthmart.sources.storage import materialize
from tests.compare import rows
from tests.llm.made_up import EDGE_CASE_TEXTS, create_documents_df, generate_prose


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    rng = random.Random(1)
    clean_texts = {doc_id: generate_prose(rng, 20) for doc_id in [*range(60), None]}
    # Synthetic email address.
    clean_texts[0] += " The ka is for mi@example.com"
    texts = [
        *clean_texts.items(),
        (1, clean_texts[1]),
        (100, clean_texts[2] + " The end."),
        *enumerate(EDGE_CASE_TEXTS, start=200),
    ]
    docs_df = create_documents_df(
        spark,
        [(doc_id, text, None, rng.choice(["a", "b", None])) for doc_id, text in texts],
    )
    input_columns = docs_df.columns
    id_counts = {}
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stage_outputs[name] = materialize(stage(spark, docs_df, small_dir))
        id_counts[name] = Counter(doc_id for doc_id, in rows(docs_df, "doc_id"))
        assert docs_df.columns == input_columns
    assert id_counts["quality"] == Counter([*clean_texts, 1, 100])
    assert (
        id_counts["near_duplicates"]
        == id_counts["personal_data"]
        == Counter(clean_texts.keys())
    )
    redacted = clean_texts[0].replace("mi@example.com", "[EMAIL]")
    assert rows(
        stage_outputs["personal_data"].filter("doc_id = 0"), "text", "n_chars"
    ) == [(redacted, len(redacted))]
    assert (
        max(id_counts["mixing"].values()) == 2 and 85 < id_counts["mixing"].total() < 98
    )

    pieces_df = corpus_pipeline.pack(spark, docs_df, small_dir).selectExpr(
        "inline(pieces)"
    )
    assert (
        Counter(doc_id for doc_id, in rows(pieces_df.filter("start = 0"), "doc_id"))
        == id_counts["mixing"]
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
