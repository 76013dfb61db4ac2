"""Search, mixing, sharding and packing against plain calculations."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logtally.llm import mixing, packing, sharding, top_scores


def test_best_matches_are_those_of_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = {i: rng.normal(size=8).round(1).tolist() for i in range(300)}
    vectors |= {300: vectors[0], 301: vectors[0], 302: vectors[5][:4]}
    rows = [*vectors.items(), (0, vectors[0]), (400, None), (401, [float("nan")]), (410, [None, 1.0]), (None, vectors[1])]
    got = top_scores.best_matches(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 10 == 0, k=7)
    exact = {i: np.floor(np.float32(v + [0] * (8 - len(v))).astype(float) * 1024).astype(int) for i, v in vectors.items()}
    expected = []
    for q in (i for i in exact if i % 10 == 0):
        best = sorted((-int(exact[q] @ exact[i]), i) for i in exact if i != q)[:7]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_blocks_below_the_cutoff_are_skipped(monkeypatch):
    rng = np.random.default_rng(3)
    compared = []
    partial_scores = top_scores._partial_scores
    monkeypatch.setattr(top_scores, "_partial_scores", lambda q, v: compared.append(len(q)) or partial_scores(q, v))
    centres = np.eye(16) * 1000
    queries = np.rint(centres[:4] + rng.normal(size=(4, 16)) * 20).astype(np.int64)
    blocks = [np.rint(c + rng.normal(size=(30, 16)) * 20).astype(np.int64) for c in centres]

    def batch(number, vectors):
        columns = {"ids": np.arange(30) + 100 * number, "vectors": vectors, "query_ids": np.arange(-4, 0), "query_cutoffs": np.full(4, top_scores._NONE), "query_vectors": queries}
        return pa.RecordBatch.from_pydict({name: pa.array([x.astype(np.int64).tobytes()], pa.binary()) for name, x in columns.items()})

    found = pa.Table.from_batches(top_scores._best_of_task((batch(*b) for b in enumerate(blocks)), top_scores._best_of_lists, 5)).to_pylist()
    scores = queries @ np.concatenate(blocks).T
    assert sorted((r["query_id"], r["score"]) for r in found) == sorted((q - 4, s) for q in range(4) for s in np.sort(scores[q])[-5:])
    assert compared == [4, 3, 2, 1]  # of 16 blocks; a query that has found its own block needs no other


def test_clustered_and_equal_vectors_give_all_scores(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "CANDIDATES", 50)
    monkeypatch.setattr(top_scores, "QUERIES", 7)
    rng = np.random.default_rng(4)
    exact = rng.integers(-9, 9, size=(6, 12))[rng.integers(0, 6, size=900)] * 4 + rng.integers(0, 2, size=(900, 12))
    exact[300:600] = exact[300]  # a third of all rows are copies
    rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(exact)], "vec_id long, embedding array<long>")
    got = top_scores.best_matches(rows, F.col("vec_id") % 9 == 0, k=4, scale=1).collect()
    scores = exact @ exact.T
    expected = [(q, rank, i, scores[q, i]) for q in range(0, 900, 9)
                for rank, i in enumerate(sorted((i for i in range(900) if i != q), key=lambda i: (-scores[q, i], i))[:4], start=1)]
    assert sorted(map(tuple, got)) == expected


def test_fewer_candidates_than_wanted(spark):
    rows = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_scores.best_matches(rows, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 1024 * 2048)]
    assert top_scores.best_matches(rows.limit(0), F.lit(True)).collect() == []


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 23), ["b", "a", None, "c"][i % 7 % 4], "clash") for i in range(4000)] + [(5000, None, "a", ""), (5001, "", "empty", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, last string")
    got = mixing.add_copies(docs, [3, 1, 2]).collect()
    size = Counter()
    for r in got:
        size[r.source] += r.size
    assert size == {s: sum(len((t or "").split()) for _, t, x, _ in rows if x == s) for s in size}
    weights = dict(zip([*sorted(s for s in size if s), None], [3, 1, 2, 3, 1], strict=False))
    target, left = {}, 1.5 * sum(size.values())
    while True:  # give by weight, and take back what exceeds twice a source's size
        level = left / sum(w for s, w in weights.items() if s not in target)
        full = [s for s, w in weights.items() if s not in target and w * level > 2 * size[s]]
        if not full:
            break
        target |= {s: 2 * size[s] for s in full}
        left = 1.5 * sum(size.values()) - sum(target.values())
    target |= {s: w * level for s, w in weights.items() if s not in target}
    for s in size:
        mine = [r for r in got if r.source == s]
        assert all(abs(r.target - target[s]) < 1e-6 and r.source_size == size[s] and 0 <= r.copies <= 2 for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - target[s]) <= 12
    assert sorted(got, key=str) == sorted(mixing.add_copies(docs.repartition(3), [3, 1, 2]).collect(), key=str)
    repeated = mixing.mixed(docs, [3, 1, 2])
    assert repeated.columns == docs.columns
    assert Counter(r.doc_id for r in repeated.collect()) == {r.doc_id: r.copies for r in got if r.copies}
    assert mixing.mixed(docs.limit(0), [1]).collect() == []


def test_copies_are_packed_apart_and_slices_are_even(spark, tmp_path, monkeypatch):
    docs = spark.range(6000).selectExpr("id AS doc_id", "repeat('w ', CAST(1 + id % 9 AS INT)) AS text", "IF(id % 10 = 0, 'rare', 'x') AS source")
    mixing.mixed(docs, [3, 1]).write.parquet(str(tmp_path / "mixed"))
    batches = defaultdict(list)
    for r in corpus_pipeline.pack(spark, spark.read.parquet(str(tmp_path / "mixed")), "").collect():
        batches[r.doc_id].append(r.batch)
    twice = [b for b in batches.values() if len(b) == 2]
    assert len(twice) > 500
    assert sum(a == b for a, b in twice) < 0.01 * len(twice)

    largest = []
    plain = mixing.materialise
    monkeypatch.setattr(mixing, "SLICES", 200)
    monkeypatch.setattr(mixing, "materialise", lambda df: largest.append(df) or plain(df))
    mixing.add_copies(docs, [1], share=0.0001).count()
    earlier = sorted(r.earlier for df in largest if "earlier" in df.columns for r in df.where("_source = 'x'").collect())
    assert max(b - a for a, b in zip(earlier, earlier[1:], strict=False)) < 0.02 * earlier[-1]


def test_higher_chances_are_taken_more_often(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'a b c' AS text", "'s' AS source")
    got = mixing.add_copies(docs, [1], share=0.5, chance=F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)).collect()
    taken = Counter(r.doc_id % 2 for r in got if r.copies)
    assert sum(taken.values()) == 2000
    assert taken[0] > 1.4 * taken[1]


def test_slots_are_shared_evenly_and_stay(spark):
    shards = ["s%d" % k for k in range(20)]
    before, after = (sharding.claimed_slots(x, 5003) for x in (shards, shards[:-1]))
    assert set(Counter(before).values()) <= {250, 251}
    moved = sum(a != b for a, b in zip(before, after, strict=True) if a != 19)
    assert moved < 0.1 * 5003
    rows = spark.createDataFrame([(k, k) for k in [None, None, *range(500), 7]], "key long, slot long")
    got = sharding.add_shard(rows, "key", shards, 5003).collect()
    assert len(got) == 503
    assert all(r.shard == shards[before[r.slot]] for r in got)
    places = defaultdict(set)
    for r in got:
        places[r.key].add(r.shard)
    assert all(len(s) == 1 for s in places.values())


def test_boundaries_need_the_least_padding():
    rng = np.random.default_rng(6)
    for _ in range(20):
        longest = np.unique(rng.integers(1, 60, 9))
        documents = rng.integers(1, 30, len(longest))
        for buckets in (1, 2, 3, 4):
            def padded(ends):
                return sum(n * min(e for e in ends if e >= x) for x, n in zip(longest, documents, strict=True))
            best = min(padded([*inner, longest[-1]]) for k in range(buckets) for inner in combinations(longest[:-1], k))
            ends = packing.best_boundaries(longest, documents, buckets)
            assert len(ends) <= buckets
            assert padded(ends) == best


def test_batches_keep_to_the_budget(spark):
    docs = spark.createDataFrame([(i, i * 7 % 301) for i in range(3000)] + [(1, None), (1, 50_000)], "doc_id long, batch long")
    got = packing.add_batches(docs, F.col("batch"), budget=1000, buckets=6).collect()
    assert len(got) == 3002
    batches = defaultdict(list)
    for r in got:
        assert r.length <= r.padded_length
        batches[r.batch].append(r)
    for rows in batches.values():
        assert len({r.bucket for r in rows}) == 1
        assert len(rows) == 1 or sum(r.padded_length for r in rows) <= 1000 or rows[0].padded_length == 0
    assert packing.add_batches(docs.limit(0), F.col("batch")).collect() == []


@pytest.mark.parametrize("buckets", [1, 2, 3])
def test_only_longer_documents_exceed_the_budget(spark, buckets):
    docs = spark.createDataFrame([(n,) for n in [10] * 300 + [996, 999, 1000, 1001, 1002, 1300]], "n long")
    got = packing.add_batches(docs, F.col("n"), budget=1000, buckets=buckets).collect()
    padded = Counter()
    for r in got:
        padded[r.batch] += r.padded_length
    assert {r.n for r in got if padded[r.batch] > 1000} == {1001, 1002, 1300}


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    """Made-up documents; the password is invented."""
    texts = ["clean text number %d about topic %d and its %d details" % (i, i * 3, i * 7) for i in range(40)] + ["the very same words in two rows"] * 2 + ["note the password=abcdef0123 here", None, ""]
    rows = [(i, t, "en", "s%d" % (i % 2), len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == set(range(len(texts))) - {41}
    assert kept[42] == "note the [SECRET] here"
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 40
