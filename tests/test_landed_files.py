"""Landed JSON array files checked against a brute-force decode with the standard library."""

import gzip
import json
import os

import pytest

from dimloom.plans import file_ingest


def _brute_force(root):
    import pyarrow.parquet as pq

    table = pq.read_table(os.path.join(root, "landed_files.parquet")).to_pylist()
    rows, valid = [], set()
    for f in table:
        if not (f["path"].endswith(".json") or f["path"].endswith(".json.gz")):
            continue
        data = f["content"]
        if data[:2] == b"\x1f\x8b":
            data = gzip.decompress(data)
        try:
            value = json.loads(data.decode("utf-8"))
        except (ValueError, UnicodeDecodeError):
            continue
        if not isinstance(value, list):
            continue
        valid.add(f["path"])
        for i, element in enumerate(value):
            rows.append((f["path"], i, element, f["modified_ms"]))
    return rows, valid


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_explode_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want, _ = _brute_force(root)
    got = file_ingest.json_array_explode(spark, root).collect()
    assert sorted((r.file_path, r.element_index) for r in got) == sorted((p, i) for p, i, _, _ in want)
    by_key = {(p, i): e for p, i, e, _ in want}
    for r in got:
        element = by_key[(r.file_path, r.element_index)]
        assert json.loads(r.payload) == element
        assert r.shipment_id == element.get("shipment_id")
        assert r.unit_price == element.get("unit_price")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_shipment_dedup_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want, _ = _brute_force(root)
    best, copies, files = {}, {}, {}
    for path, idx, e, mtime in want:
        sid = e.get("shipment_id")
        if sid is None:
            continue
        copies[sid] = copies.get(sid, 0) + 1
        files.setdefault(sid, set()).add(path)
        rank = (mtime, path, -idx)
        if sid not in best or rank > best[sid][0]:
            best[sid] = (rank, e)
    got = {r.shipment_id: r for r in file_ingest.raw_shipment_dedup(spark, root).collect()}
    assert set(got) == set(best)
    for sid, (_, e) in best.items():
        r = got[sid]
        assert (r.copies, r.files) == (copies[sid], len(files[sid]))
        assert (r.supplier_code, r.quantity, r.currency) == (e.get("supplier_code"), e.get("quantity"), e.get("currency"))
