"""Record versions against a plain replay, file by file and row by row."""

from __future__ import annotations

import datetime as dt

import pytest

from parcelflow import jobs, schemas as S
from parcelflow.operators import versions
from parcelflow.sources import landing

DAY = dt.datetime(2020, 1, 1)


def _plain_versions(files: list[tuple]) -> list[tuple]:
    """``files``: (time, path, annual, digest, rows), each row its 16 fields; None for the rows of a malformed file."""
    closed, table, merged, digest = [], [], set(), None  # table: [fields, path, valid_from]
    status, key = S.SOURCE_FIELDS.index("record_status"), S.SOURCE_FIELDS.index(S.KEY)
    for time, path, annual, new_digest, rows in sorted(files, key=lambda f: f[:2]):
        repeated = path in merged if annual else new_digest == digest
        digest = digest if annual else new_digest
        if repeated or rows is None:
            continue
        merged.add(path)
        held = {r[0][key] for r in table} - {None}
        acting = [] if annual else [r for r in rows if r[status] in ("C", "D") and r[key] in held]
        if len({r[key] for r in acting}) < len(acting):
            continue
        acts = {r[key]: r for r in acting}
        after = []
        for fields, by, since in table:
            act = acts.get(fields[key])
            if act is None:
                after.append([fields, by, since])
                continue
            closed.append((*fields, by, since, time))
            if act[status] == "C":
                after.append([act, path, time])
        table = after + [[r, path, time] for r in rows if (annual or r[status] == "A") and r[key] not in held]
    return closed + [(*fields, by, since, None) for fields, by, since in table]


def _files(spark, d: str) -> list[tuple]:
    def contents(df, column="_source_file"):
        found: dict[str, list[tuple]] = {}
        for r in df.select(column, *S.SOURCE_FIELDS).collect():
            found.setdefault(r[0], []).append(tuple(r)[1:])
        return found

    first: dict[str, dt.datetime] = {}
    for r in jobs.read_table(spark, d, "ingest_audit").collect():
        path = (r["s3_path"] or "").removeprefix(S.LANDING_PREFIX)
        first[path] = min(first.get(path, r["updated_ts"]), r["updated_ts"])
    digest = lambda p: None if p.startswith("annual/") else p[-68:-4]
    files = [(first.get(p, dt.datetime(1970, 1, 1)), p, p.startswith("annual/"), digest(p), rows) for p, rows in contents(jobs.read_table(spark, d, "past_feed")).items()]
    now = contents(landing.csv_scan(jobs.read_table(spark, d, "feed_lines")), "file_path") | contents(jobs.read_table(spark, d, "change_feed"))
    listed = landing.landing_manifest(jobs.read_table(spark, d, "landed_files")).collect()
    return files + [(r["landed_ts"], r["path"], r["kind"] == "annual", r["digest"], now.get(r["path"])) for r in listed]


def _sorted(rows) -> list[tuple]:
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_versions_equal_a_plain_replay(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    want = _plain_versions(_files(spark, d))
    history = jobs.raw_as_of(spark, d)
    assert _sorted(history.collect()) == _sorted(want)
    moment = dt.datetime(2025, 10, 1)
    stored_then = [v for v in want if v[-2] <= moment and (v[-1] is None or v[-1] > moment)]
    assert _sorted(jobs.versions.as_of(history, moment).collect()) == _sorted(stored_then)


def test_a_reload_holds_the_versions_still_stored(spark, data_root):
    d = f"{data_root}/sf0.001"
    want = [v[:-2] for v in _plain_versions(_files(spark, d)) if v[-1] is None]
    assert _sorted(jobs.full_reload(spark, d).drop("_loaded_at").collect()) == _sorted(want)


def test_only_ids_that_several_files_name_get_a_timeline(spark, monkeypatch):
    annual, monthly = (versions.Landing(path, 1, DAY + dt.timedelta(i), path == "annual", None) for i, path in enumerate(("annual", "monthly")))
    sale = lambda i, status, path: tuple(i if c == S.KEY else status if c == "record_status" else None for c in S.SOURCE_FIELDS) + (path, 1)
    rows = [sale(f"a{i}", "A", "annual") for i in range(9)] + [sale("a0", "C", "monthly"), sale("b", "A", "monthly"), sale("c", "D", "monthly"), sale(None, "A", "monthly")]
    schema = ", ".join(f"{c} string" for c in [*S.SOURCE_FIELDS, "_source_file"]) + ", landing int"
    folded, timelines = [], versions._timelines
    monkeypatch.setattr(versions, "_timelines", lambda placed: folded.append(placed.select(S.KEY).distinct().count()) or timelines(placed))
    found, failed = versions.record_versions(spark.createDataFrame(rows, schema), [annual, monthly])
    now = sorted((r[S.KEY] or "", r["_source_file"]) for r in found.filter("valid_to is null").collect())
    assert now == [("", "monthly"), ("a0", "monthly")] + [(f"a{i}", "annual") for i in range(1, 9)] + [("b", "monthly")]
    assert folded == [1] and not failed
