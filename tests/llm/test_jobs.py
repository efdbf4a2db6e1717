"""Digests and settings of the jobs over stored tables."""

from __future__ import annotations

import hashlib
import math
import random

from trailmark.llm import jobs


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fill_in_middle_digests(spark, tmp_path):
    texts = {k: f"word{k} né  two\nthree " * (k % 5) for k in range(60)}
    spark.createDataFrame([*texts.items(), (60, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.fill_in_middle_texts(spark, str(tmp_path)).collect()
    assert len(rows) == 61 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = texts.get(r.doc_id) or ""
        assert r.restored_sha256 == sha(text)
        if r.form == "plain":
            assert r.output_sha256 == sha(text) and r.prefix_chars is None
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            parts = f"<P>{text[:a]}<S>{text[b:]}<M>" if r.form == "psm" else f"<S>{text[b:]}<P>{text[:a]}<M>"
            assert r.output_sha256 == sha(parts + text[a:b])


def test_embedding_cluster_digests(spark, tmp_path):
    rng = random.Random(5)
    vectors = {k: [rng.choice([-0.5, 0.5]) + rng.random() / 8 for _ in range(64)] for k in range(30)}
    spark.createDataFrame([*vectors.items(), (30, [0.0] * 63)], "vec_id long, embedding array<double>").write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = jobs.embedding_clusters(spark, str(tmp_path)).collect()
    # Fewer vectors than clusters: each is a centroid, numbered by the hash of its key.
    order = sorted(vectors, key=lambda k: sha(f"2:{k}"))
    assert {r.vec_id: r.cluster for r in rows} == {k: n for n, k in enumerate(order)}
    for r in rows:
        assert (r.distance, r.cluster_inertia, r.inertia) == (0, 0, 0)
        assert r.centroid_sha256 == sha(",".join(str(math.floor(256 * x)) for x in vectors[r.vec_id]))


def test_similar_documents_share_nine_tenths(spark, tmp_path):
    words = [f"w{k}" for k in range(82)]  # 80 runs of three words
    rows = [(5, " ".join(words)), (3, " ".join(words[:74])), (1, " ".join(words[:73])), (9, " ".join(words).upper()), (7, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    # 72 of 80 runs link 3 with 5, and 1 is reached through 3.
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.similar_documents(spark, str(tmp_path)).collect()}
    assert got == {5: (80, 1), 3: (72, 1), 1: (71, 1), 9: (80, 1), 7: (0, 7)}
