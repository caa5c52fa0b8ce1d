"""Queries compared with straightforward Python implementations over the raw files."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import unicodedata

import pyarrow.parquet as pq

from nutrispark.plans import quality, staging
from nutrispark.sources import raw


def _rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def _pick(names):
    objs = [e for e in names or [] if isinstance(e, dict)]
    for lang in ("main", "en", None):
        for e in objs:
            text = e.get("text")
            if (lang is None or e.get("lang") == lang) and isinstance(text, str) and len(text) > 0:
                return text
    return None


def _parse(s):
    if s is None:
        return None
    if not ((s.startswith("[") and s.endswith("]")) or (s.startswith("{") and s.endswith("}"))):
        return s
    try:
        v = json.loads(s)
    except ValueError:
        return s
    if isinstance(v, dict):
        if "text" in v:
            return v["text"] if v["text"] is None or isinstance(v["text"], str) else json.dumps(v["text"])
        return next((v[k] for k in ("main", "en") if isinstance(v.get(k), str)), None)
    return _pick(v) if isinstance(v, list) else s


def test_edit_validation_matches_python(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    rows = _rows(root, "off_edits")
    codes = {r["code"] for r in _rows(root, "off_products")}
    creates = {r["code"] for r in rows if r["action"].strip().lower() == "create"}
    seen, expected = set(), {}
    for i, r in enumerate(rows):
        action, reasons, name = r["action"].strip().lower(), [], r["product_name"]
        if action not in ("update", "create", "delete"):
            reasons.append("unknown_action")
        if r["edit_id"] in seen:
            reasons.append("repeated_delivery")
        seen.add(r["edit_id"])
        if action == "create" and r["code"] in codes:
            reasons.append("create_existing")
        if action in ("update", "delete") and r["code"] not in codes | creates:
            reasons.append("unknown_code")
        if name is not None and name[:1] in ("[", "{"):
            try:
                json.loads(name)
            except ValueError:
                reasons.append("bad_name")
        if reasons:
            expected[i] = reasons
    got = {r.row_index: list(r.reasons) for r in quality.validate_off_edits(spark, root, write=False).collect()}
    assert got == expected


def test_manifest_matches_hashlib(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = {r.file: (r.bytes, r.sha256) for r in raw.ingest_manifest(spark, root).collect()}
    for table in raw.RAW_SCHEMAS:
        path = f"{root}/{table}.parquet"
        with open(path, "rb") as f:
            assert got[f"{table}.parquet"] == (os.path.getsize(path), hashlib.sha256(f.read()).hexdigest())


def test_landing_keeps_every_row_in_order(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    counts = {r.table: r.rows for r in staging.land_raw_sources_query(spark, root, str(tmp_path)).collect()}
    for table in raw.RAW_SCHEMAS:
        assert counts[table] == pq.ParquetFile(f"{root}/{table}.parquet").metadata.num_rows
    from nutrispark.sources.store import read_table

    landed = [r.edit_id for r in read_table(spark, str(tmp_path / "off_edits")).orderBy("_ord").collect()]
    assert landed == [r["edit_id"] for r in _rows(root, "off_edits")]


def test_category_components_match_union_find(spark, data_dir):
    from nutrispark.catalog import tag_to_category
    from nutrispark.plans import analytics

    root = f"{data_dir}/sf0.01"
    vocab = tag_to_category()
    pairs, nodes = {}, set()
    for r in staging.clean_off_products(spark, root).collect():
        cats = sorted({vocab[t] for t in r.categories_tags or [] if t in vocab})
        nodes.update(cats)
        for a, b in itertools.combinations(cats, 2):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), n in pairs.items():
        if n >= 5:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    got = {r.category: r.component for r in analytics.category_components(spark, root).collect()}
    assert got == expected
