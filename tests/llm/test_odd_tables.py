"""Empty tables, nulls in every column, repeated rows and clashing column names."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm import language, linear, mixing, near_text, packing, quality, secrets, sharding, toxicity

#: Names that the operators use for columns of their own.
CLASHES = ["score", "_score", "label", "whole", "_row", "size", "copies", "node", "spans", "_language", "component_id", "kept"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join("%s string" % c for c in CLASHES)
ROWS = [(i, "some plain text with its own number %d and %d" % (i, i * i), "en", "a", 40, *CLASHES) for i in range(30)]
ROWS += [ROWS[3], ROWS[3], (50, None, None, None, None, *[None] * len(CLASHES)), (51, "", "en", "b", 0, *CLASHES), (None,) * (5 + len(CLASHES))]


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("odd"))
    rows = [(i, 1, i % 2) for i in range(20)] + [(None, 1, 1), (21, None, None)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    return folder


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_keep_columns_and_clean_documents(spark, labels_dir, name, stage, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = stage(spark, docs, labels_dir)
    if name != "packing":
        assert got.columns == docs.columns
    kept = got.collect()
    if name != "mixing":  # which takes some documents twice and others not at all
        assert {r.doc_id for r in kept} == {r[0] for r in rows}
    assert all(r.node in ("node", None) and r.whole in ("whole", None) and r._score in ("_score", None) for r in kept)


def test_added_columns_replace_only_their_namesakes(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    model = linear.LinearModel(quality.FEATURES, np.zeros(1 << quality.FEATURES.bits))
    added = {
        "score": [quality.add_quality(docs, model), toxicity.add_toxicity(docs, model)],
        "lang_pred score": [language.add_language(docs, language.fit_languages(docs))],
        "spans": [secrets.add_secret_spans(docs)],
        "text": [secrets.mask_secrets(docs)],
        "size source_size target copies": [mixing.add_copies(docs, [3, 1, 2])],
        "slot shard": [sharding.add_shard(docs, "doc_id", ["x", "y"], 101)],
        "length bucket padded_length batch": [packing.add_batches(docs, F.length("text"))],
    }
    for names, results in added.items():
        for got in results:
            assert sorted(got.columns) == sorted({*docs.columns, *names.split()})
            others = [c for c in docs.columns if c not in names.split()]
            assert sorted(map(str, got.select(*others).collect())) == sorted(map(str, docs.select(*others).collect()))


def test_repeated_and_missing_ids(spark, labels_dir):
    def text(topic, last):
        return " ".join("%s%d" % (topic, k) for k in range(60)) + " " + last

    rows = [(7, text("a", "x")), (7, text("a", "x")), (None, text("b", "x")), (None, text("b", "y")), (7, text("c", "x")),
            (8, text("d", "x")), (8, None), (8, ""), (9, text("d", "y")), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    near_text.near_duplicates(docs).collect()
    kept = corpus_pipeline.keep_one_of_each(spark, docs, labels_dir).collect()
    assert sorted((r.text or "")[:1] for r in kept) == ["", "", "", "a", "b", "c", "d"]
