"""Ingest: schema checks, paged responses, snapshots and row-level validation,
each checked against a plain-Python reading of the same tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd
import pytest

from eventcast.operators import projection
from eventcast.plans import jobs
from eventcast.plans import queries as q
from eventcast.sources.live import fetch_live
from eventcast.sources.paged_http import page_params
from eventcast.sources.snapshot import read_snapshots, write_snapshots

WANTED = [
    "camis",
    "inspection_date",
    "inspection_type",
    "grade",
    "score",
    "violation_code",
    "violation_description",
    "critical_flag",
]


def _frames(folder):
    pages = pd.read_parquet(os.path.join(folder, "fetch_pages.parquet"))
    cols = pd.read_parquet(os.path.join(folder, "source_columns.parquet"))
    return pages, cols


def _expected_runs(folder):
    """Status and winner of every run, straight from the completeness rule."""
    pages, cols = _frames(folder)
    names = cols.groupby("dataset_id")["field_name"].apply(set).to_dict()
    runs = {}
    for fid, g in pages.groupby("fetch_id"):
        g = g.sort_values("page_offset")
        bodies = [json.loads(b) if b is not None else None for b in g["body"]]
        arrays = [isinstance(b, list) for b in bodies]
        n_records = sum(len(b) for b in bodies if isinstance(b, list))
        ds = g["dataset_id"].iloc[0]
        limit = int(g["page_limit"].iloc[0])
        if not {"camis", "inspection_date"} <= names.get(ds, set()):
            status = "schema_error"
        elif (g["http_status"] != 200).any() or not all(arrays):
            status = "stopped"
        else:
            offsets = list(g["page_offset"])
            sizes = [len(b) for b in bodies]
            ok = offsets == [i * limit for i in range(len(offsets))]
            ok = ok and all(s == limit for s in sizes[:-1]) and sizes[-1] < limit
            status = "complete" if ok else "cut_off"
        runs[fid] = {
            "snapshot_name": g["snapshot_name"].iloc[0],
            "dataset_id": ds,
            "status": status,
            "n_pages": len(g),
            "n_records": n_records,
            "last": g["fetched_at"].max(),
            "pages": g,
            "bodies": bodies,
        }
    winners = {}
    for fid, r in runs.items():
        if r["status"] == "complete":
            best = winners.get(r["snapshot_name"])
            if best is None or (r["last"], fid) > (runs[best]["last"], best):
                winners[r["snapshot_name"]] = fid
    return runs, winners


def _day(text):
    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?", text):
        return None
    try:
        return dt.date.fromisoformat(text[:10])
    except ValueError:
        return None


def test_lookback_bound_clamps_leap_day():
    assert projection.lookback_since("2024-02-29", 1) == dt.date(2023, 2, 28)
    assert projection.lookback_since("2026-01-01", 3) == dt.date(2023, 1, 1)


def test_lookback_and_projection(spark, odd_dir):
    raw = pd.read_parquet(os.path.join(odd_dir, "inspection_rows.parquet"))
    bound = dt.date(2023, 1, 1)
    keep = raw[[(d is not None and d >= bound) for d in raw["inspection_date"].map(_day)]]
    got = q.lookback_filter_query(spark, odd_dir)
    assert set(got.columns) == {"row_seq", *WANTED}
    assert sorted(r.row_seq for r in got.collect()) == sorted(keep["row_seq"])
    assert q.source_projection_query(spark, odd_dir).count() == len(raw)


def test_raw_type_validation(spark, odd_dir):
    raw = pd.read_parquet(os.path.join(odd_dir, "inspection_rows.parquet"))
    got = {(r.row_seq, r.column_name, r.problem) for r in jobs.raw_type_validation_query(spark, odd_dir).collect()}
    missing_key = {s for s, c in zip(raw["row_seq"], raw["camis"]) if c is None}
    assert {s for s, c, p in got if p == "missing_key"} == missing_key
    bad_dates = {s for s, d in zip(raw["row_seq"], raw["inspection_date"]) if d is not None and _day(d) is None}
    assert {s for s, c, p in got if p == "bad_date"} == bad_dates
    # Grades that strip and upper-case to A, B or C pass.
    ok = {"A", "B", "C"}
    bad_grades = {s for s, g in zip(raw["row_seq"], raw["grade"]) if g is not None and g.strip().upper() not in ok}
    assert {s for s, c, p in got if p == "bad_grade"} == bad_grades


def _replayed(responses: pd.DataFrame, cols: pd.DataFrame) -> dict[str, list | None]:
    """Each source's records by asking page after page, or None where the read fails."""
    out = {}
    for name, r in responses.sort_values("response_id").groupby("source_name"):
        out[name] = None
        fields = set(cols[cols.dataset_id == r.dataset_id.iloc[0]].field_name)
        limit = int(r.page_limit.iloc[0])
        if r.dataset_id.nunique() > 1 or r.page_limit.nunique() > 1 or limit <= 0 or not {"camis", "inspection_date"} <= fields:
            continue
        pages, records, offset = dict(list(r.groupby("page_offset"))), [], 0
        while True:
            tries = pages.get(offset, r[:0])[["http_status", "body"]].values.tolist()[:6]
            answer = next((t for t in tries if t[0] not in (429, 500, 502, 503, 504)), (0, ""))
            try:
                body = json.loads(answer[1]) if answer[0] == 200 else None
            except ValueError:
                body = None
            if not isinstance(body, list) or len(body) > limit:
                break
            records += body
            if len(body) < limit:
                out[name] = records
                break
            offset += limit
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_live_sources_give_all_records_or_none(spark, request, folder):
    path = request.getfixturevalue(folder)
    tables = (pd.read_parquet(os.path.join(path, f"{t}.parquet")) for t in ("source_responses", "source_columns"))
    expected = _replayed(*tables)
    got = {}
    for r in q.paged_fetch_query(spark, path).orderBy("source_name", "row_seq").collect():
        got.setdefault(r.source_name, []).append((r.row_seq, r.camis, r.grade, r.inspection_date))
    for name, records in expected.items():
        rows = [(i, x.get("camis"), x.get("grade"), _day(x.get("inspection_date"))) for i, x in enumerate(records or [])]
        assert got.get(name, []) == rows, name
    failures = {r.source_name for r in q.paged_fetch_failures_query(spark, path).collect()}
    assert failures == {name for name, records in expected.items() if records is None}


COLUMNS = [("d1", "camis"), ("d1", "inspection_date"), ("d1", "grade"), ("d2", "camis")]


def _live(spark, tmp_path, pages: dict[int, object], dataset: str = "d1"):
    for offset, body in pages.items():
        (tmp_path / f"page-{offset}.json").write_text(json.dumps(body))
    columns = spark.createDataFrame(COLUMNS, "dataset_id string, field_name string")
    options = {"page_url": f"file://{tmp_path}/page-{{offset}}.json", "page_size": "2", "max_concurrency": "2", "retries": "0"}
    return fetch_live(spark, dataset, columns, f"{tmp_path}/out", **options)


# Made-up pages of two records each.
FULL = [{"camis": "1", "inspection_date": "2024-05-06T00:00:00.000"}, {"camis": "2", "grade": " b "}]


def test_live_read_goes_on_while_pages_are_full(spark, tmp_path):
    rows = _live(spark, tmp_path, {0: FULL, 2: FULL, 4: FULL, 6: [], 8: FULL}).orderBy("row_seq").collect()
    assert [(r.row_seq, r.camis) for r in rows] == [(i, str(1 + i % 2)) for i in range(6)]
    assert (rows[0].inspection_date, rows[1].grade) == (dt.date(2024, 5, 6), " b ")


@pytest.mark.parametrize(
    "pages, reason",
    [
        ({0: FULL, 2: {"error": True}, 4: []}, "before the last"),
        ({0: FULL * 2, 2: []}, "before the last"),
        ({0: FULL, 2: FULL}, "no page ends"),
    ],
)
def test_incomplete_live_reads_fail(spark, tmp_path, pages, reason):
    with pytest.raises(RuntimeError, match=reason):
        _live(spark, tmp_path, pages)


def test_page_request_names_columns_bound_and_order():
    got = page_params(["grade", "camis"], "seen_on", "2019-07-15", "row_no", 40, 120)
    assert got == {
        "$select": "grade, camis", "$where": "seen_on >= '2019-07-15'", "$order": "seen_on ASC, row_no ASC", "$limit": "40", "$offset": "120",
    }
    assert "$where" not in page_params(["grade"], "seen_on", None, "row_no", 40, 0)


PAGE = "page_id bigint, fetch_id string, snapshot_name string, dataset_id string, since_date string, page_offset bigint, page_limit int, http_status int, fetched_at timestamp, body string"


def _page(number: int, run: str, snapshot: str, status: int, body: object, limit: int = 2) -> tuple:
    return (number, run, snapshot, "d1", "2024-01-01", 0, limit, status, dt.datetime(2025, 1, number), json.dumps(body))
