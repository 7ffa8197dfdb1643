"""The incremental array splitter against json.loads, including chunk boundaries and bad files."""

import gzip
import io
import json
import random

import pytest

from dimloom.sources import json_arrays as ja


def _split(text: str, chunk: int, monkeypatch) -> list[str]:
    monkeypatch.setattr(ja, "_CHUNK", chunk)
    return list(ja.iter_array_elements(io.StringIO(text)))


def _random_array(seed: int) -> list:
    rnd = random.Random(seed)
    items = []
    for i in range(rnd.randint(0, 30)):
        items.append({"id": i, "q": rnd.choice([None, 1.10, 12345678901234, -0.5, "text, with \"quotes\" and ]"]),
                      "name": "Zürich ñ €", "tags": [rnd.randint(0, 9) for _ in range(rnd.randint(0, 4))], "nested": {"a": [1, {"b": None}]}})
        if rnd.random() < 0.2:
            items.append(items[-1])
    return items


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize("chunk", [1, 3, 17, 1 << 20])
def test_elements_round_trip(seed, chunk, monkeypatch):
    data = _random_array(seed)
    text = json.dumps(data, ensure_ascii=False, indent=seed % 3 or None)
    parts = _split(text, chunk, monkeypatch)
    assert [json.loads(p) for p in parts] == data


@pytest.mark.parametrize("text", ['{"a": 1}', '[{"a": 1}, {"b": ', "[1, 2", "", "[1] [2]", "null", '[1,,2]'])
def test_not_one_array_is_rejected(text, monkeypatch):
    with pytest.raises(ja.NotOneArray):
        _split(text, 4, monkeypatch)


def test_empty_array(monkeypatch):
    assert _split("  [ ]  ", 2, monkeypatch) == []


def test_split_json_arrays_on_spark(spark):
    good = json.dumps([{"shipment_id": 1}, {"shipment_id": 2}]).encode()
    rows = [("a.json", good), ("b.json.gz", gzip.compress(good)), ("c.json", b'[{"shipment_id": 3}, '), ("d.json", b'{"x": 1}')]
    files = spark.createDataFrame(rows, "path string, content binary")
    elements, rejected = ja.split_json_arrays(files)
    assert sorted((r.file_path, r.element_index) for r in elements.collect()) == [("a.json", 0), ("a.json", 1), ("b.json.gz", 0), ("b.json.gz", 1)]
    assert sorted(r.file_path for r in rejected.collect()) == ["c.json", "d.json"]
