"""Repairs hold the store's rules, and a second one changes nothing."""

from conftest import odd_dir, rows_of
from pyspark.sql import functions as F

from landbook.operators.identity import stored_key_ids
from landbook.plans import loads, store_repair
from landbook.sources import tables


def test_repaired_store_is_sound_and_stays_as_it_is(spark):
    store = loads.seeded_store(spark, odd_dir(), "repair-test")
    loads.monthly_load(store, tables.pp_monthly(spark, odd_dir()))
    before = store.transactions().select("Tran_uid").distinct().count()
    report = rows_of(store_repair.repair_store(store))
    keys = stored_key_ids(store.properties()).drop("Postcode")
    assert keys.count() == keys.select("PropertyID").distinct().count() == keys.drop("PropertyID").distinct().count() == len(report)
    assert store.transactions().join(keys, "PropertyID", "left_anti").count() == 0
    aside = spark.read.parquet(f"{store.root}/quarantine/*")
    assert {r["reason"] for r in aside.select("reason").distinct().collect()} <= {"void_id", "unknown_id"}
    both = store.transactions().select("Tran_uid").union(aside.select("Tran_uid"))
    assert both.distinct().count() == before
    numbers = keys.select("outcode", F.substring_index("PropertyID", "-", -1).cast("long").alias("n"))
    assert numbers.join(store.counters(), "outcode").where("n > last_seq").count() == 0

    state = [sorted(rows_of(store.rows(t)), key=repr) for t in ("properties", "transactions", "counters", "uses")]
    again = rows_of(store_repair.repair_store(store))
    assert sorted(r[:9] + r[10:] for r in again) == sorted(r[:9] + r[10:] for r in report)  # all but n_merged
    assert {r[9] for r in again} == {0}
    assert [sorted(rows_of(store.rows(t)), key=repr) for t in ("properties", "transactions", "counters", "uses")] == state
