"""The corpus pipeline from end to end, on a small landing folder with odd rows added."""

import os

import pytest

import corpus_pipeline
from caseflow.llm.text_arrays import stored

# Invented texts; ids from 9000 on are not used by the landing folder.
PLAIN = " ".join(f"word{i} of the quiet morning" for i in range(60))
ODD = [(None, PLAIN), (None, PLAIN), (9001, PLAIN + " and one more"), (9002, PLAIN + " and one more"), (9002, PLAIN + " and one more"), (9003, None),
       (9004, ""), (9005, " " * 200_000 + "x"), (9006, "a <|endoftext|> b"), (9007, "first text of this id"), (9007, "quite another text of it")]


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The landing folder with extra columns whose names the stages use themselves."""
    path = tmp_path_factory.mktemp("landing")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    odd = spark.createDataFrame(ODD, "doc_id bigint, text string")
    docs = docs.unionByName(odd, allowMissingColumns=True).selectExpr("*", "1 n_bytes", "'s' spans", "2 kept", "3 k", "4 root", "5 component_id")
    docs.write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{path}/{name}.parquet")
    return str(path)


def test_stages_keep_what_they_should(spark, landing):
    docs = spark.read.parquet(f"{landing}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stored(stage(spark, docs, landing), "stage")
        assert docs.columns == before.columns
        kept[name] = sorted((r["doc_id"] or 0, r["text"]) for r in docs.where("doc_id is null or doc_id > 9000").select("doc_id", "text").fillna("").collect())
    assert len(kept["toxicity"]) == len(ODD)
    assert [k for k, _ in kept["near copies"]] == [0, 9001, 9003, 9004, 9005, 9006, 9007, 9007]
    assert dict(kept["repeated text"])[0] == PLAIN  # a missing id comes first, so its text is the original
    assert {9003, 9004, 9006, 9007} <= {k for k, _ in kept["benchmark decontamination"]}
    pieces = corpus_pipeline.pack_sequences(spark, docs, landing)
    assert pieces.where("start = 0").count() == docs.count()


def test_no_documents(spark, landing):
    docs = spark.read.parquet(f"{landing}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, landing).count() == 0
