"""Data-quality assertions over the models and marts.

Each check returns its violations as a DataFrame (empty means pass). Nulls pass every
check except ``check_not_null``. ``quality_report`` runs all declared assertions and
reports one row per assertion, failures included when zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow import schemas as S
from parcelflow.plans.models import null_safe_left_join
from parcelflow.session import stored

# Allowed values of the cleaned code columns.
ACCEPTED_VALUES = {
    "property_type": ["D", "S", "T", "F", "O"],
    "old_new": ["Y", "N"],
    "duration": ["F", "L"],
    "ppd_category_type": ["A", "B"],
    "record_status": ["A", "C", "D"],
}

# The reference day used when none is given.
DEFAULT_AS_OF = dt.date(2026, 9, 1)


def check_not_null(staged: DataFrame, columns=("transaction_id", "price", "date_of_transfer")) -> DataFrame:
    """One row per (row, column) whose value is null: column_name, transaction_id, _source_file."""
    exploded = staged.select(
        F.col("transaction_id"),
        F.col("_source_file"),
        F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])).alias("column_name"),
    )
    return exploded.filter(F.col("column_name").isNotNull()).select("column_name", "transaction_id", "_source_file")


def check_unique(df: DataFrame, column: str = "transaction_id") -> DataFrame:
    """Non-null values held by more than one row, with ``n_rows``.

    Rows are first counted by a short hash of the value, so that values which occur once,
    mostly all of them, aren't shuffled.
    """
    held = df.filter(F.col(column).isNotNull()).select(column, F.xxhash64(column).alias("_hash"))
    shared = stored(held.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("_hash"), "repeated")
    counts = held.join(shared, "_hash", "left_semi").groupBy(column).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("n_rows") > 1)


def check_accepted_values(staged: DataFrame, accepted: dict[str, list[str]] = ACCEPTED_VALUES) -> DataFrame:
    """Non-null code values outside their lists, per column, with ``n_rows``.

    The five columns are unpivoted in one pass and aggregated together, so the scan
    and the shuffle happen once for all of them.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in accepted])
    ).alias("p")
    cells = staged.select(pairs).select("p.column_name", "p.value")
    bad = None
    for c, values in accepted.items():
        cond = (F.col("column_name") == c) & ~F.col("value").isin(*values)
        bad = cond if bad is None else bad | cond
    return (
        cells.filter(F.col("value").isNotNull() & bad)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_relationship(fact: DataFrame, properties: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact rows whose non-null property key or sale date has no dimension row.

    Only key columns travel: fact keys anti-join the property keys (a shuffle on the
    key), and dates anti-join the calendar, which is at most 20,000 rows and is
    broadcast.
    """
    prop = (
        fact.filter(F.col("property_key").isNotNull())
        .select("transaction_id", "property_key")
        .join(properties.select("property_key").distinct(), "property_key", "left_anti")
        .select(F.lit("property").alias("relationship"), "transaction_id", F.col("property_key").alias("value"))
    )
    days = calendar.select(F.col("date_day").alias("date_of_transfer"))
    date = (
        fact.filter(F.col("date_of_transfer").isNotNull())
        .select("transaction_id", "date_of_transfer")
        .join(F.broadcast(days), "date_of_transfer", "left_anti")
        .select(
            F.lit("date").alias("relationship"),
            "transaction_id",
            F.date_format("date_of_transfer", "yyyy-MM-dd").alias("value"),
        )
    )
    return prop.unionByName(date)


def check_positive_price(enriched: DataFrame) -> DataFrame:
    """Sales priced zero or below (null prices pass)."""
    return enriched.filter(F.col("price") <= 0).select("transaction_id", "price")


def check_no_future_dates(enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Sales dated after the reference day (null dates pass)."""
    return enriched.filter(F.col("date_of_transfer") > F.lit(as_of)).select("transaction_id", "date_of_transfer")


def _one_pass(df: DataFrame, checks: list[tuple[str, str, str, Column]]) -> DataFrame:
    """Several row-level counts of one model in a single aggregate, unpivoted to rows."""
    agg = df.agg(*[expr.alias(f"c{i}") for i, (_, _, _, expr) in enumerate(checks)])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"c{i}").cast("bigint").alias("failures"))
                for i, (m, c, r, _) in enumerate(checks)
            ]
        )
    ).alias("r")
    return agg.select(rows).select("r.*")


def _key_rules(key_counts: DataFrame, model: str, key: str) -> DataFrame:
    """Not-null and unique failures of a key from its per-value row counts, in one aggregate."""
    k = F.col(key)
    return _one_pass(
        key_counts,
        [
            (model, key, "not_null", F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0))),
            (model, key, "unique", F.count_if(k.isNotNull() & (F.col("n") > 1))),
        ],
    )


def quality_report(enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF, marts: tuple[DataFrame, DataFrame, DataFrame] | None = None) -> DataFrame:
    """All 29 declared assertions as rows of (model, column_name, rule, failures).

    With ``marts`` (property dimension, calendar and fact, as written) these tables are
    checked themselves; without, the marts that the sales would give.

    Staging, enriched and fact rows are one-to-one projections of the same sales
    (enriched keeps staging's values, the fact keeps enriched rows and adds the
    address key), so their row-level rules are evaluated together on the enriched
    rows in a single aggregate, with the calendar relationship folded in through a
    broadcast of the calendar (at most 20,000 days). One uniqueness aggregate on
    the id serves the three row-level models. The property dimension is built once;
    fact keys are counted per key before meeting the dimension's keys, so only
    distinct keys are shuffled for the relationship check.
    """
    from parcelflow.plans.models import dim_date, dim_property, property_key

    properties, calendar, fact = marts or (dim_property(enriched), dim_date(enriched), enriched.withColumn("property_key", property_key()))
    days = calendar.select(F.col("date_day").alias("date_of_transfer"), F.lit(True).alias("_in_calendar")).distinct()
    dated_fact = fact.join(F.broadcast(days), "date_of_transfer", "left")
    row_rules = [("stg", c, "not_null", F.count_if(F.col(c).isNull())) for c in ("transaction_id", "price", "date_of_transfer")]
    row_rules += [
        ("int", c, "not_null", F.count_if(F.col(c).isNull()))
        for c in ("transaction_id", "price", "date_of_transfer", "transaction_year", "transaction_month", "transaction_month_start")
    ]
    row_rules += [
        ("int", "price", "positive_price", F.count_if(F.col("price") <= 0)),
        ("int", "date_of_transfer", "no_future_date", F.count_if(F.col("date_of_transfer") > F.lit(as_of))),
    ]
    fact_rules = [("fact", c, "not_null", F.count_if(F.col(c).isNull())) for c in ("transaction_id", "property_key", "date_of_transfer", "price")]
    fact_rules.append(
        ("fact", "date_of_transfer", "relationships", F.count_if(F.col("date_of_transfer").isNotNull() & F.col("_in_calendar").isNull()))
    )
    parts = [_one_pass(enriched, row_rules), _one_pass(dated_fact, fact_rules)] if marts else [_one_pass(dated_fact, row_rules + fact_rules)]

    repeated = check_unique(enriched).select(F.count(F.lit(1))).scalar()
    offending = check_accepted_values(enriched)
    accepted = offending.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    repeated_facts = check_unique(fact).select(F.count(F.lit(1))).scalar() if marts else repeated
    unique_rows = [(m, "transaction_id", "unique", n) for m, n in (("stg", repeated), ("int", repeated), ("fact", repeated_facts))]
    spark = enriched.sparkSession
    parts.append(
        spark.range(1).select(
            F.explode(
                F.array(*[F.struct(F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"), v.cast("bigint").alias("failures")) for m, c, r, v in unique_rows])
            ).alias("r")
        ).select("r.*")
    )
    names = spark.createDataFrame([(c,) for c in ACCEPTED_VALUES], "column_name string")
    parts.append(
        names.join(accepted, "column_name", "left").select(
            F.lit("stg").alias("model"), "column_name", F.lit("accepted_values").alias("rule"), F.coalesce("n", F.lit(0)).cast("bigint").alias("failures")
        )
    )

    dp_keys = properties.groupBy("property_key").agg(F.count(F.lit(1)).alias("n"))
    parts.append(_key_rules(dp_keys, "dim_property", "property_key"))
    day_keys = calendar.groupBy("date_day").agg(F.count(F.lit(1)).alias("n"))
    parts.append(_key_rules(day_keys, "dim_date", "date_day"))
    fact_keys = fact.filter(F.col("property_key").isNotNull()).groupBy("property_key").agg(F.count(F.lit(1)).alias("n"))
    missing = fact_keys.join(dp_keys.select("property_key"), "property_key", "left_anti")
    parts.append(
        missing.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit("fact").alias("model"), F.lit("property_key").alias("column_name"), F.lit("relationships").alias("rule"), "failures"
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def judge_sales(enriched: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Each sale with ``failed_rules``, the sorted names of the row rules that it breaks."""
    # Stored, these few ids are sent to the sales instead of shuffling all sales to them.
    repeated = stored(check_unique(enriched).select("transaction_id", F.lit(True).alias("_repeated")), "repeated-ids")
    rules = {f"not_null:{c}": F.col(c).isNull() for c in ("transaction_id", "price", "date_of_transfer")}
    rules |= {f"accepted_values:{c}": ~F.col(c).isin(*values) for c, values in ACCEPTED_VALUES.items()}
    rules |= {
        "unique:transaction_id": F.col("_repeated"),
        "positive_price": F.col("price") <= 0,
        "no_future_date": F.col("date_of_transfer") > F.lit(as_of),
    }
    broken = F.array_compact(F.array(*[F.when(rules[name], F.lit(name)) for name in sorted(rules)]))
    return enriched.join(repeated, "transaction_id", "left").select(*enriched.columns, broken.alias("failed_rules"))


def orphans(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Sales whose address (null-safe on postcode, paon, saon) has no dimension row."""
    marked = null_safe_left_join(sales, properties.select(*S.ADDRESS, F.lit(True).alias("_found")), S.ADDRESS)
    return marked.filter(F.col("_found").isNull()).drop("_found")


def unmatched_fact_keys(fact: DataFrame) -> DataFrame:
    """One row: facts whose property key is null."""
    return fact.agg(F.count_if(F.col("property_key").isNull()).cast("bigint").alias("unmatched_properties"))


def orphan_null_profile(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """One row: orphan sales and how many lack postcode, paon or saon."""
    o = orphans(sales, properties)
    return o.agg(
        F.count(F.lit(1)).cast("bigint").alias("unmatched_rows"),
        F.count_if(F.col("postcode").isNull()).cast("bigint").alias("null_postcodes"),
        F.count_if(F.col("paon").isNull()).cast("bigint").alias("null_paon"),
        F.count_if(F.col("saon").isNull()).cast("bigint").alias("null_saon"),
    )


def top_orphan_addresses(sales: DataFrame, properties: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` orphan addresses with the most sales (a top-k report)."""
    o = orphans(sales, properties)
    counts = o.groupBy(*S.ADDRESS).agg(F.count(F.lit(1)).alias("transaction_count"))
    order = [F.col("transaction_count").desc()] + [F.col(c).asc_nulls_first() for c in S.ADDRESS]
    return counts.orderBy(*order).limit(k)
