"""Loading response files and compacting the landing table. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from beatgrid.plans import landing_jobs
from beatgrid.sources import read_responses
from beatgrid.sources.schemas import LANDING
from tests.conftest import sf_dir, spark_rows

DAY = dt.datetime(2026, 3, 1, 23, 59, 59, 123456)


def record(**changes):
    row = {"run_id": 1, "endpoint": "artist", "request_key": " a\"é\n ", "market": None, "page_offset": None, "status": 200,
           "body": '{"a": "x\r\n\\" "', "fetched_at": "2026-03-01T23:59:59.123456Z", "landed_at": "2026-03-02T00:00:00.000001Z"}
    return json.dumps({k: v for k, v in (row | changes).items() if v != "absent"}, ensure_ascii=False)


def test_files_load_once_and_bad_lines_are_set_aside(spark, tmp_path):
    files, table, rejects = (str(tmp_path / n) for n in ("files", "table", "rejects"))
    (tmp_path / "files").mkdir()
    good = [record(), record(body=""), record(body=None), record(body="absent", run_id=2), record(body=None, run_id=2)]
    bad = ["", "{", record() + "}", record(run_id=None), record(landed_at="absent"), record(fetched_at="soon"), "[1]"]
    (tmp_path / "files" / "a.json").write_text("\n".join([good[0], *bad[:4], *good]) + "\n", encoding="utf-8")
    (tmp_path / "files" / "b.json").write_text("\n".join([*good[2:], *bad[4:]]), encoding="utf-8")
    for source in (f"{files}/a.json", files, files):
        loaded = landing_jobs.ingest_files(spark, source, table, rejects)
    rows = loaded.orderBy("run_id", F.col("body").desc_nulls_last()).collect()
    assert [(r.run_id, r.body) for r in rows] == [(1, '{"a": "x\r\n\\" "'), (1, ""), (1, None), (2, None)]
    assert rows[0].request_key == " a\"é\n " and rows[0].fetched_at == DAY
    assert sorted(r.line for r in spark.read.parquet(rejects).collect()) == sorted(bad)
    parts = list((tmp_path / "table").glob("part-*"))
    assert parts and all(".zstd." in p.name for p in parts)


def test_compaction_keeps_each_row_once_and_touches_only_new_parts(spark, tmp_path):
    table, landing = str(tmp_path / "table"), read_responses(spark, sf_dir("sf0.01"))
    early = F.col("landed_at") < dt.datetime(2026, 7, 1)
    landing_jobs.compact_landing(landing.where(early), table)
    landing_jobs.compact_landing(landing.where(~early), table)
    (tmp_path / "table" / "merge=3").mkdir()  # a merge that was stopped
    compacted = landing_jobs.read_compacted(spark, table)
    assert spark_rows(compacted.select(*LANDING.names)) == spark_rows(landing.distinct())
    want = landing.withColumn("fetch_date", F.to_date("fetched_at"))
    kept = want.distinct().groupBy("endpoint", "fetch_date").agg(
        F.count("*").alias("kept"), F.coalesce(F.sum(F.length("body")), F.lit(0)).alias("chars"))
    want = want.groupBy("endpoint", "fetch_date").agg(F.count("*").alias("landed")).join(kept, ["endpoint", "fetch_date"])
    assert spark_rows(landing_jobs.compaction_summary(compacted)) == spark_rows(want)
    old = {p.relative_to(tmp_path / "table" / "merge=1") for p in (tmp_path / "table" / "merge=1").glob("*/*")}
    new = {p.relative_to(tmp_path / "table" / "merge=2") for p in (tmp_path / "table" / "merge=2").glob("*/*")}
    assert old - new and new - old


def test_compaction_of_nothing(spark, tmp_path):
    empty = spark.createDataFrame([], LANDING)
    landing_jobs.compact_landing(empty, str(tmp_path / "table"))
    assert landing_jobs.compaction_summary(landing_jobs.read_compacted(spark, str(tmp_path / "table"))).count() == 0


def test_compaction_reads_each_file_once(spark, tmp_path):
    source, table = str(tmp_path / "landing zone"), str(tmp_path / "table")
    landing = read_responses(spark, sf_dir("sf0.001"))
    landing.where("endpoint <> 'artist'").repartition(2).write.partitionBy("endpoint").parquet(source)
    first = landing_jobs.compact_new_files(spark, source, table)
    assert first > 0 and landing_jobs.compact_new_files(spark, source, table) == 0
    landing.where("endpoint = 'artist'").coalesce(1).write.mode("append").partitionBy("endpoint").parquet(source)
    (tmp_path / "table" / "_merged_files" / "merge=2").mkdir()  # a merge that was stopped before it wrote rows
    (tmp_path / "table" / "merge=2").mkdir()
    assert landing_jobs.compact_new_files(spark, source, table) == 1
    compacted = landing_jobs.read_compacted(spark, table)
    assert compacted.agg(F.sum("copies")).first()[0] == landing.count()
    assert spark_rows(compacted.select(*LANDING.names)) == spark_rows(landing.distinct())
