"""A cell that holds most vectors is compared in groups of bounded size."""

from __future__ import annotations

import numpy as np

from orderlens.llm import vector_dedup


def test_groups_stay_small_when_one_cell_holds_most_vectors(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 100)
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 20)
    compare = vector_dedup._compare

    def noting(*settings):
        run, folder = compare(*settings), str(tmp_path)

        def noted(group):
            with open(f"{folder}/sizes", "a") as file:
                file.write(f"{group.num_rows}\n")
            return run(group)

        return noted

    monkeypatch.setattr(vector_dedup, "_compare", noting)
    rng = np.random.default_rng(6)
    x = np.concatenate([np.eye(8)[0] + rng.normal(size=(300, 8)) * 0.02, rng.normal(size=(100, 8))])
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    links = {r.vec_id: r.n_links for r in vector_dedup.near_duplicate_vectors(vectors).collect()}
    assert [links[i] for i in range(400)] == ((unit @ unit.T >= vector_dedup.THRESHOLD).sum(axis=1) - 1).tolist()
    # Two blocks of about 20, dealt by a hash.
    assert max(map(int, (tmp_path / "sizes").read_text().split())) <= 80
