"""The monthly backlog against a plain, row-by-row replay of the merge rules in pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from parcelflow import jobs, schemas as S
from parcelflow.operators import audit
from parcelflow.sources import landing


def _replay(raw: pd.DataFrame, feed: pd.DataFrame, order: list[tuple[str, bool]], now: dt.datetime) -> pd.DataFrame:
    table = raw.copy()
    for path, load in order:
        if not load:
            continue
        f = feed[feed["_source_file"] == path]
        stored = set(table["transaction_id"].dropna())
        cd = f[f["record_status"].isin(["C", "D"]) & f["transaction_id"].notna() & f["transaction_id"].isin(stored)]
        if cd["transaction_id"].duplicated().any():
            continue
        changes = {r["transaction_id"]: r for _, r in cd[cd["record_status"] == "C"].iterrows()}
        deletes = set(cd[cd["record_status"] == "D"]["transaction_id"])
        rows = []
        for _, r in table.iterrows():
            k = r["transaction_id"]
            if k in deletes:
                continue
            if k in changes:
                c = changes[k]
                r = r.copy()
                for col in S.NON_KEY_FIELDS:
                    r[col] = c[col]
                r["_source_file"] = path
                r["_loaded_at"] = pd.Timestamp(now)
            rows.append(r)
        adds = f[(f["record_status"] == "A") & (f["transaction_id"].isna() | ~f["transaction_id"].isin(stored))].copy()
        adds["_loaded_at"] = pd.Timestamp(now)
        table = pd.concat([pd.DataFrame(rows, columns=table.columns), adds[table.columns]], ignore_index=True)
    return table


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for r in pdf[S.RAW_COLUMNS].itertuples(index=False):
        out.append(tuple(None if (v is None or (isinstance(v, float) and pd.isna(v))) else (pd.Timestamp(v).to_pydatetime() if c == "_loaded_at" else v) for c, v in zip(S.RAW_COLUMNS, r)))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_backlog_matches_replay(spark, sf):
    raw = jobs.read_table(spark, sf, "price_paid").toPandas()
    feed = jobs.read_table(spark, sf, "change_feed").toPandas()
    landed = jobs.read_table(spark, sf, "landed_files")
    gate = audit.changed_monthly_files(landing.landing_manifest(landed), jobs.read_table(spark, sf, "ingest_audit")).orderBy("run_order")
    order = [(r["path"], r["load"]) for r in gate.collect()]
    want = _rows(_replay(raw, feed, order, jobs.CLOCK))
    got = _rows(jobs.monthly_backlog(spark, sf).toPandas())
    assert len(got) == len(want)
    assert got == want
