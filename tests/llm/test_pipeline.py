"""The whole pipeline over real tables with a copy and a benchmark passage added."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from parcelflow.llm.quality_rules import keep_good


def test_pipeline_drops_copies_and_benchmark_passages(spark, data_root, tmp_path):
    tables = {name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("documents", "labels", "benchmark")}
    documents = tables["documents"]
    good = keep_good(documents, tables["labels"]).orderBy(F.length("text").desc(), "doc_id").collect()
    copied, spoilt = good[0], good[1]
    passage = tables["benchmark"].orderBy(F.length("text").desc()).first()["text"]
    copy_id = documents.agg(F.max("doc_id")).first()[0] + 1
    copy = documents.where(F.col("doc_id") == copied.doc_id).withColumn("doc_id", F.lit(copy_id).cast(documents.schema["doc_id"].dataType))
    text = F.when(F.col("doc_id") == spoilt.doc_id, F.concat("text", F.lit("\n" + passage))).otherwise(F.col("text"))
    tables["documents"] = documents.withColumn("text", text).unionByName(copy)
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")

    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert copied.doc_id in rows and copy_id not in rows
    assert spoilt.doc_id not in rows
    assert all(r.restored for r in rows.values())
    ids = {r.doc_id for r in good}
    assert rows.keys() <= ids and len(rows) > 0.8 * len(ids)
