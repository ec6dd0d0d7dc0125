"""Packed ids, and the loads that shuffle them."""

import os

from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.ids import packed_time, unpacked_time, with_packed_ids, with_readable_ids
from starmart.operators import facts
from starmart.plans.pipeline import staged

# Ids made up for the test: packed ones, and texts that only look like them.
IDS = ["0" * 32, "ab" * 16, "AB" * 16, "ab" * 16 + "\n", "x" * 32, "é", "", "0" * 15, "\0" * 16, None]


def test_packed_ids_are_equal_only_where_their_texts_are(spark):
    packed = with_packed_ids(spark.createDataFrame([(i, i) for i in IDS], "order_id string, other string"))
    assert packed.dtypes == [("order_id", "binary"), ("other", "string")]
    assert len({r.order_id for r in packed.collect()}) == len(IDS)
    assert [r.order_id for r in with_readable_ids(packed).collect()] == IDS


def test_packed_times_come_back_as_the_same_text(spark):
    # Times made up for the test, most of them not well formed.
    times = ["2018-02-03 04:05:06", "0000-00-00 00:00:00", "2018-02-03", "2018-02-03 04:05:06\n", " 2018-02-03 04:05:06", "x", "",
             "20180203040506", None]
    rows = spark.createDataFrame([(t,) for t in times], "t string").select("t", packed_time(F.col("t")).alias("p")).select(
        "t", "p", unpacked_time(F.col("p")).alias("back")).collect()
    assert [r.back for r in rows] == times
    assert len(rows[0].p) == 7 and len({bytes(r.p) for r in rows if r.p is not None}) == len(times) - 1


def test_snapshots_differ_in_repeats_and_missing_values(spark):
    def rows(*ids):
        return spark.createDataFrame([(i, 1) for i in ids], "order_id string, n int")

    assert jobs._same_rows(rows("a", None, "a"), rows("a", "a", None)) and jobs._same_rows(rows(), rows())
    assert not jobs._same_rows(rows("a", "a"), rows("a")) and not jobs._same_rows(rows("a"), rows(None))


def test_parts_of_the_order_context_save_a_shuffle(spark, data_dir):
    wh, _ = jobs.loaded(spark, os.path.join(data_dir, "sf0.001"))
    inputs = (staged(wh, "orders"), staged(wh, "customers"), wh.table("dim_customer"), staged(wh, "payments"),
              wh.table("dim_payment_type"))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffles = [facts.lookup_keys(staged(wh, "order_items"), context, wh.table("dim_product"), wh.table("dim_seller"))
                    ._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(")
                    for context in (facts.order_context(*inputs), facts.order_parts(*inputs))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert shuffles[1] < shuffles[0]


def test_order_times_are_packed_while_they_are_shuffled(spark, data_dir):
    wh, _ = jobs.loaded(spark, os.path.join(data_dir, "sf0.001"))
    found, _ = facts.order_parts(staged(wh, "orders"), staged(wh, "customers"), wh.table("dim_customer"),
                                 staged(wh, "payments"), wh.table("dim_payment_type"))
    assert {dict(found.dtypes)[c] for c in facts.ORDER_TIMES} == {"binary"}
