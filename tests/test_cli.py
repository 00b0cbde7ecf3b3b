"""The command line runs the ingest on a folder of extracts."""

from __future__ import annotations

import os
import uuid

from ordermart.__main__ import main
from ordermart.tables import SOURCE_TABLES
from tests.fixtures import day_one


def test_ingest_command(spark, sf001, scratch_dir, capsys):
    main([
        "ingest", "--date", "2024-01-01", "--source", sf001,
        "--lake", os.path.join(scratch_dir, "lake"),
        "--database", f"cli_{uuid.uuid4().hex[:8]}", "--warehouse", os.path.join(scratch_dir, "wh"),
        "--tables", "raw_sellers,raw_customers",
    ])
    out = capsys.readouterr().out
    assert "raw_sellers" in out and "loaded" in out


def test_ingest_from_a_database_with_plain_table_names_and_export(spark, scratch_dir, capsys):
    driver = "org.apache.derby.iapi.jdbc.AutoloadedDriver"
    shop, analytics = (f"jdbc:derby:memory:t{uuid.uuid4().hex[:8]};create=true" for _ in range(2))
    raw = day_one(spark)
    for table in SOURCE_TABLES:
        raw[f"raw_{table}"].write.jdbc(shop, table, properties={"driver": driver})
    lake = os.path.join(scratch_dir, "lake")
    main([
        "ingest", "--date", "2024-01-01", "--jdbc-url", shop, "--jdbc-driver", driver, "--lake", lake,
        "--database", f"cli_{uuid.uuid4().hex[:8]}", "--warehouse", os.path.join(scratch_dir, "wh"),
        "--split-columns", "order_items=order_item_id", "--split-groups", "3",
    ])
    assert capsys.readouterr().out.count("loaded") == 9
    main(["export", "--date", "2024-01-01", "--lake", lake, "--jdbc-url", analytics, "--jdbc-driver", driver])
    assert capsys.readouterr().out.count("loaded") == 9
    loaded = spark.read.jdbc(analytics, "raw_order_items", properties={"driver": driver})
    assert loaded.count() == raw["raw_order_items"].count()
