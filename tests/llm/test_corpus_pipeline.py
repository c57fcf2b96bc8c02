"""The stages from documents to packed sequences, each on what the last one kept."""

import corpus_pipeline
from tests.conftest import data_dir

# A made-up passage that two texts share, and a made-up line that three share.
PASSAGE = " ".join(f"passage{k}" for k in range(60))
LINE = "this very line stands in three documents"


def own(name, words=80):
    return " ".join(f"{name}{k}" for k in range(words))


def test_each_stage_takes_effect_and_keeps_clean_documents(spark):
    labels = f"{data_dir()}/sf0.01"
    texts = {
        1: own("clean"), 2: own("copy"), 3: own("copy") + " end", 4: own("a") + " " + PASSAGE, 5: own("b") + " " + PASSAGE,
        6: own("x") + "\n" + LINE, 7: own("y") + "\n" + LINE, 8: own("z") + "\n" + LINE.upper(), 9: None, 10: "",
    }
    docs = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in texts.items()], "doc_id long, text string, carried string, n_chars long")
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = stage(spark, docs, labels)
        assert docs.columns == ["doc_id", "text", "carried", "n_chars"]
    # Both texts go on from "79 ", so the shared bytes begin there.
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left == {
        1: texts[1], 2: texts[2], 4: own("a")[:-2], 5: own("b")[:-2], 6: own("x"), 7: own("y"), 8: texts[8], 9: "", 10: "",
    }
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, labels)
    assert {r.doc_id for r in packed.collect()} == set(left)


def test_only_characters_cut_by_removed_passages_go(spark):
    # Made-up texts with U+FFFD of their own. é and ũ end with the same byte, è and é begin with the same.
    texts = {1: own("a") + " �é" + PASSAGE + "è� end", 2: own("b") + " �ũ" + PASSAGE + "é� end", 3: "clean � text"}
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.drop_common_passages(spark, docs, "").collect()}
    assert left == {1: own("a") + " �� end", 2: own("b") + " �� end", 3: texts[3]}


def test_pipeline_runs_over_tables_and_nothing(spark):
    for folder in ("sf0.01", "odd"):
        assert corpus_pipeline.run(spark, f"{data_dir()}/{folder}").count() > 500
    docs = spark.read.parquet(f"{data_dir()}/sf0.01/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, f"{data_dir()}/sf0.01").count() == 0
