"""Bronze column checks and the playlist cleanup plan, with rows made up for the tests."""

from __future__ import annotations

import json

from beatgrid.operators import validation
from beatgrid.operators import extract, responses
from beatgrid.plans import layers
from beatgrid.sources.schemas import BRONZE
from tests.conftest import sf_dir


def test_each_kind_of_fault_is_counted(spark):
    schema = "id string, popularity string, followers string, duration_ms string, release_date string"
    rows = spark.createDataFrame([
        ("a", " 57 ", "2147483648", "0", "2024-02-29"),
        ("", "None", "9223372036854775808", "-1", "2023-02-29"),
        ("  ", "7.5", None, "1.5", "2024"),
        (None, "", " 3", "5\n", " 2024-01-01"),
        ("\t", "3000000000", "1", None, None),
    ], schema)
    found = {r.column_name: r[2:] for r in validation.column_quality(rows, "t").collect()}
    assert found == {"id": (5, 1, 2, 0, 0), "popularity": (5, 0, 1, 1, 4), "followers": (5, 1, 0, 1, 1),
                     "duration_ms": (5, 1, 0, 0, 3), "release_date": (5, 1, 0, 1, 3)}
    assert validation.unreadable_rows(rows).count() == 4


def test_empty_tables_still_list_their_columns(spark, tmp_path):
    tables = {name: spark.createDataFrame([], schema) for name, schema in BRONZE.items()}
    found = layers.bronze_validation(tables, str(tmp_path / "rejects")).collect()
    assert len(found) == 21 and not any(any(r[2:]) for r in found)


def test_rejects_are_the_rows_with_unreadable_values(spark):
    found = layers.bronze_validation_report(spark, sf_dir("sf0.01")).collect()
    assert len(found) == 21
    assert {r.column_name for r in found if r.unreadable} <= {"popularity", "followers", "duration_ms", "release_date"}


def landed(spark, items):
    body = json.dumps({"total": len(items), "items": items})
    return spark.createDataFrame(
        [(1, "playlist", "p", None, 0, 200, body)], "run_id long, endpoint string, request_key string, market string, "
        "page_offset long, status int, body string").selectExpr("*", "timestamp'2026-01-01' fetched_at", "timestamp'2026-01-01' landed_at")
