"""The jobs over whole tables, on a made-up folder: digests, held-out rows and decisions."""

import hashlib
import zlib

import pytest

from logtally.llm import duplicates, layout, leaks, scores


#: Invented texts; the credentials open nothing.
SECRETS = {
    1: "password = hunter2222 and é token:short7 AKIA" + "B" * 16,
    2: "id 0123456789abcdef01234567, secret: abc",
    3: None,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))
    good, rude = "a calm note about rivers number %d and hills", "you blargface number %d go away snotwit"
    docs = [(i, SECRETS[i], "en", "a") for i in SECRETS] + [(i, (rude if i % 3 == 0 else good) % i, "en", "b") for i in range(10, 400)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(path + "/documents.parquet")
    # A held-out row is labelled the wrong way round, so that learning from it would show.
    labels = [(i, int((i % 3 != 0) != held_out(i)), int((i % 3 == 0) != held_out(i))) for i in range(10, 400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(path + "/labels.parquet")
    return path


def held_out(doc_id):
    return zlib.crc32(b"%d" % doc_id) % 5 == 0


@pytest.mark.parametrize(("job", "cut", "wanted"), [(scores.document_quality, 0.3, lambda i: i % 3 != 0), (scores.document_toxicity, 0.5, lambda i: i % 3 == 0)])
def test_scores_are_decided_and_held_out_labels_unused(spark, folder, job, cut, wanted):
    got = job(spark, folder).collect()
    assert len(got) == 393
    assert all(r.held_out == held_out(r.doc_id) and r.predicted == int(r.score >= cut) for r in got)
    assert all(r.predicted == wanted(r.doc_id) for r in got if r.doc_id >= 10)


def test_secret_digest(spark, folder):
    got = {r.doc_id: r for r in leaks.document_secrets(spark, folder).collect()}
    spans = {1: ["assign:0:21", "assign:28:40", "access:41:61"], 2: ["hex:3:27"], 3: []}
    for doc_id, listed in spans.items():
        r = got[doc_id]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(kind) for s in listed) for kind in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()


def test_mix_takes_whole_copies(spark, folder):
    got = layout.document_mix(spark, folder).collect()
    assert all(r.taken in (0, r.size, 2 * r.size) for r in got)
    for source in ({1, 2, 3}, {r.doc_id for r in got} - {1, 2, 3}):
        rows = [r for r in got if r.doc_id in source]
        assert {r.source_size for r in rows} == {sum(r.size for r in rows)}
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= max(r.size for r in rows)


def test_documents_that_differ_in_a_number_are_apart(spark, folder):
    assert all(r.kept and r.component_id == r.doc_id for r in duplicates.duplicate_documents(spark, folder).collect())
