"""Streams keep lines on disk, not in the memory of the executors."""

from conftest import good_line, make_raw
from orderlens.streaming import streams


def test_first_lines_are_kept_without_a_state_store(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), tmp_path / "state"

    def land(*rows):
        make_raw(spark, [good_line(**r) for r in rows]).write.mode("append").parquet(landing)

    land({"id": "1", "product": "copy", "batch_id": 2}, {"id": "2", "product": "only", "batch_id": 2})
    assert streams.run_dedup_lines(spark, landing, str(state)).count() == 2
    land({"id": "1", "product": "first", "batch_id": 1}, {"id": "2", "product": "later", "batch_id": 3})
    kept = streams.run_dedup_lines(spark, landing, str(state)).collect()
    assert {r["id"]: r["product"] for r in kept} == {1: "first", 2: "only"}
    assert (state / "checkpoint" / "offsets").exists() and not (state / "checkpoint" / "state").exists()


def test_quarantine_does_not_cache_the_landed_lines(spark, tmp_path, monkeypatch):
    def refuse(*_):
        raise AssertionError("lines are cached")

    monkeypatch.setattr(type(spark.range(1)), "persist", refuse)
    rows = [good_line(id="1"), good_line(id="2", quantity="0")]
    make_raw(spark, rows).write.parquet(str(tmp_path / "landing"))
    held = streams.run_quarantine_lines(spark, str(tmp_path / "landing"), str(tmp_path / "state")).collect()
    assert [(r["id"], r["reasons"]) for r in held] == [("2", "BAD_QUANTITY")]
