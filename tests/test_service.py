"""Loads into an external search service. All files and chunks are made up for these tests."""

import json

import pytest
from docweave.plans.service import FolderService, ingest_to_service, reload_to_service


def _held(service):
    """Chunks by id in the folder that the service now uses."""
    from pathlib import Path

    return {chunk["id"]: chunk for path in Path(service.folder, service.current).glob("*.json") for chunk in json.loads(path.read_text())}


@pytest.fixture
def files(spark):
    text = " ".join(f"word{n}" for n in range(200))
    return spark.createDataFrame([("a.txt", text.encode()), ("b.csv", f"name,page_content\nA,{text}\n".encode()), ("c.pdf", b"%")], "path string, content binary")


def test_a_failing_model_leaves_the_service_as_it_was(files, tmp_path):
    def broken(texts):
        raise TypeError("no model")

    service = FolderService(str(tmp_path))
    service.client()([{"id": "kept"}])
    with pytest.raises(Exception, match="no model"):
        ingest_to_service(files, service, broken, dim=16)
    assert set(_held(service)) == {"kept"}


def test_checkpoints_reach_the_service_in_their_newest_version(spark, tmp_path):
    bodies = [("1.jsonl", 1, '{"id":"a","content":"old"}\n{"id":"b"}'), ("2.jsonl", 2, '{"id":"a","content":"new"}\n{"id":""}'), ("3.jsonl", 3, '{"id":"a"}\n{')]
    files = spark.createDataFrame(bodies, "path string, written_at int, body string")
    service = FolderService(str(tmp_path))
    for _ in range(2):
        sent, aside, report = reload_to_service(files, service)
        assert {(r.id, r.path, r.pos, r.delivered) for r in sent.collect()} == {("a", "2.jsonl", 0, True), ("b", "1.jsonl", 1, True)}
        assert {(r.path, r.reason) for r in aside.collect()} == {("2.jsonl", "missing_id"), ("3.jsonl", "malformed_json")}
        assert (report.set_aside, report.delivered) == (2, 2)
        assert _held(service) == {"a": {"id": "a", "content": "new"}, "b": {"id": "b"}}
