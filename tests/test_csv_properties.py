"""Property test: records written by Python's csv module parse back to their values."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st

from parcelflow import schemas as S
from parcelflow.sources import landing

# Field text drawn from characters that stress quoting: quotes, commas, spaces, backslashes, non-ASCII.
FIELD = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\\ŴÉ1-')), max_size=8))
RECORD = st.lists(FIELD, min_size=16, max_size=16)


def _write(record: list, quoting: int) -> str:
    buf = io.StringIO()
    csv.writer(buf, quoting=quoting, lineterminator="").writerow(["" if v is None else v for v in record])
    return buf.getvalue()


def _expected(v):
    return None if v is None or v in ("", "NULL") else v


@settings(max_examples=6, deadline=None)
@given(st.lists(RECORD, min_size=40, max_size=40), st.sampled_from([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]))
def test_written_records_parse_back(spark, records, quoting):
    lines = [("f.csv", i + 1, _write(r, quoting)) for i, r in enumerate(records)]
    df = spark.createDataFrame(lines, "file_path string, line_no bigint, record string")
    got = {r["line_no"]: [r[c] for c in S.SOURCE_FIELDS] for r in landing.csv_scan(df).collect()}
    assert got == {i + 1: [_expected(v) for v in rec] for i, rec in enumerate(records)}
