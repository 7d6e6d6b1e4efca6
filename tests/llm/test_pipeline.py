import corpus_pipeline
from tests.llm import made_up
from tests.support import collect_sorted_values
from theftmart.llm.corpus import read_corpus_table
from theftmart.sources.scratch import materialize


def test_each_stage_takes_effect_and_handles_edge_case_rows(spark, tmp_path):
    labelled = made_up.make_labelled_rows(300)
    original = made_up.prose(1_000, 200)
    # The email address is synthetic test data.
    pii_text = f"{made_up.prose(1_001)} pat@example.org"
    test_texts = [
        original,
        original,
        f"{original} bade",
        pii_text,
        made_up.rude(7),
        made_up.junk(7),
    ]
    data_dir = made_up.write_corpus(tmp_path, labelled, [*enumerate(test_texts, 1_000)])
    docs = read_corpus_table(spark, data_dir, "documents").filter("doc_id >= 1000")
    docs = docs.unionByName(
        made_up.make_edge_case_documents(spark), allowMissingColumns=True
    )

    columns, retained_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        if name == "packing":
            assert collect_sorted_values(docs.filter("doc_id = 1003"), "text")[
                0
            ].endswith(" [EMAIL]")
        docs = materialize(stage(spark, docs, data_dir), name)
        retained_by_stage[name] = {
            doc_id - 1_000
            for doc_id in collect_sorted_values(docs.filter("doc_id >= 1000"), "doc_id")
        }
    assert retained_by_stage == {
        "quality": {0, 1, 2, 3, 4},
        "toxicity": {0, 1, 2, 3},
        "near_duplicates": {0, 3},
        "pii": {0, 3},
        "packing": {0, 3},
    }


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    packed = corpus_pipeline.run(spark, made_up.write_corpus(tmp_path, []))
    assert packed.collect() == [] and "sequence_id" in packed.columns
