"""Listing folders that no kept state of a warehouse reads."""

import pytest
from pyspark.sql import functions as F

from starmart.plans import audit
from starmart.plans.retention import unused_folders
from starmart.plans.warehouse import Warehouse


def test_kept_states_keep_their_folders(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wrote = {}
    for turn in range(1, 5):
        batch = audit.open_batch(wh, audit.FULL, "RAW", None)
        if turn == 1:
            wh.publish("dim_date", spark.range(1), batch)
        wh.publish("dim_seller", spark.range(turn), batch)
        wh.materialize(spark.range(turn), batch, "changes")
        rows = spark.range(turn).selectExpr("id", f"{turn % 2} AS m")
        parts = wh.write_partitions("fact_sales", rows, batch, "m")
        wh.register_parts("fact_sales", wh.current_parts("fact_sales") | parts, batch)
        wh.pin("dim_seller", f"before_stream_b{batch}", batch)
        audit.close_batch(wh, batch, audit.SUCCESS)
        wrote[turn] = batch
    unused = unused_folders(Warehouse(spark, wh.root), 2)
    for turn in (3, 4):
        for table, rows in (("dim_date", 1), ("dim_seller", turn), ("fact_sales", 2 * turn - 1)):
            state = wh.table(table, as_of_batch=wrote[turn])
            assert state.count() == rows
            assert not [f for f in state.inputFiles() if any(f"{folder}/" in f for folder in unused)]
    names = [folder.removeprefix(f"{wh.root}/").split("/")[:2] for folder in unused]
    assert sorted(names) == sorted(2 * [["tables", "dim_seller"]] + [["tables", "fact_sales"]]
                                   + [["work", f"b{wrote[turn]:08d}"] for turn in (1, 2)])
    assert unused_folders(wh, 5) == []
    with pytest.raises(ValueError):
        unused_folders(wh, 0)


def test_snapshots_and_work_data_are_compressed_with_zstd(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    work = wh.materialize(spark.range(3), 1, "numbers")
    wh.publish("numbers", work, 1)
    parts = wh.write_partitions("parted", work.withColumn("m", F.col("id")), 1, "m")
    files = [*work.inputFiles(), *wh.table("numbers").inputFiles(), *wh.folders(list(parts.values())).inputFiles()]
    assert len(files) >= 5 and all(f.endswith(".zstd.parquet") for f in files)
