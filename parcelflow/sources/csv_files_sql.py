"""Reference SQL (DuckDB dialect) for the landing-CSV round trip."""

from __future__ import annotations

from parcelflow.operators.merge_sql import SIXTEEN

# What a landing-CSV round trip of the raw table reads back: '' and 'NULL' become null.
EXPORTED_FIELDS_SQL = "SELECT " + ", ".join(
    f"CASE WHEN {c} IN ('', 'NULL') THEN NULL ELSE {c} END AS {c}" for c in SIXTEEN.split(", ")
) + " FROM price_paid"
