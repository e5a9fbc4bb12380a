import pytest
from conftest import check_against_sql, odd_dir, sf_dir

from landbook.plans import loads
from landbook.plans.oracles import sql_for


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
def test_district_properties_matches_sql(spark, folder):
    df = loads.district_properties_job(spark, folder)
    check_against_sql(df, folder, sql_for("district_properties"))


import pyarrow.parquet as pq
from conftest import assert_same_rows, rows_of
from sequential_model import run_loads



def _pandas_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _monthly_batches(folder, district="KESTRELFORD"):
    rows = [r for r in _pandas_rows(folder, "pp_monthly") if r["district"] == district]
    months = sorted({r["batch_month"] for r in rows})
    return [(m, [r for r in rows if r["batch_month"] == m]) for m in months]


def _expected_tx(tx):
    return [
        (b, pid, r["transaction_id"], r["price"], r["date_of_transfer"], r["property_type"],
         r["old_new"], r["duration"], r["ppd_category_type"], r["record_status"])
        for b, pid, r in tx
    ]


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
@pytest.mark.parametrize(
    "job,lookup,keep",
    [
        ("monthly_load_job", "key", False),
        ("monthly_load_postcode_lookup_job", "postcode", False),
        ("monthly_load_keep_missing_postcode_job", "key", True),
    ],
)
def test_monthly_loads_match_sequential_model(spark, folder, job, lookup, keep):
    stored = _pandas_rows(folder, "property_store")
    counters = {r["outcode"]: r["last_seq"] for r in _pandas_rows(folder, "id_counters")}
    tx, _, _ = run_loads(_monthly_batches(folder), stored, counters, lookup=lookup, keep_missing=keep)
    df = getattr(loads, job)(spark, folder)
    assert_same_rows(rows_of(df), _expected_tx(tx))


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
def test_history_then_months_matches_sequential_model(spark, folder):
    hist = [r for r in _pandas_rows(folder, "price_paid") if r["district"] == "KESTRELFORD"]
    batches = [("0000-00", hist)] + _monthly_batches(folder)
    _, props, _ = run_loads(batches, [], {})
    expected = [
        (pid, r["postcode"] or "", k[0], k[1], k[2], k[3], (r["town_city"] or "").replace(",", ""),
         r["district"], r["county"])
        for pid, k, r in props
    ]
    assert_same_rows(rows_of(loads.history_then_months_job(spark, folder)), expected)


def test_historical_load_writes_consistent_tables(spark, scratch_dir):
    from landbook.sources import tables

    store = loads.historical_load(spark, tables.price_paid(spark, sf_dir()), scratch_dir + "/store")
    props = loads.stored_properties(store)
    tx = loads.loaded_transactions(store)
    counters = store.counters()
    # every transaction has a property, IDs unique and gap-free per code
    assert tx.join(props, "PropertyID", "left_anti").count() == 0
    assert props.select("PropertyID").distinct().count() == props.count()
    from pyspark.sql import functions as F

    per_code = props.groupBy(F.substring_index("PropertyID", "-", 1).alias("outcode")).agg(
        F.count("*").alias("n"), F.max(F.substring_index("PropertyID", "-", -1).cast("long")).alias("top")
    )
    assert per_code.where("n != top").count() == 0
    assert_same_rows(rows_of(counters), rows_of(per_code.select("outcode", "top")))
    # rows in equal rows out: every kept input row, repeats included
    kept = (
        tables.price_paid(spark, sf_dir())
        .where("district = 'KESTRELFORD'")
        .where(F.length(F.substring_index(F.coalesce("postcode", F.lit("")), " ", 1)) >= 2)
    )
    assert tx.count() == kept.count()


def test_history_ids_do_not_depend_on_partitioning(spark, scratch_dir):
    from landbook.sources import tables

    raw = tables.price_paid(spark, sf_dir())
    a = loads.stored_properties(loads.historical_load(spark, raw, scratch_dir + "/a"))
    b = loads.stored_properties(
        loads.historical_load(spark, raw.repartition(5).orderBy("price"), scratch_dir + "/b")
    )
    assert_same_rows(rows_of(a), rows_of(b))


def test_rerun_of_a_batch_replaces_its_output(spark, scratch_dir):
    from landbook.sources import tables

    store = loads.seeded_store(spark, sf_dir(), "rerun-test")
    monthly = tables.pp_monthly(spark, sf_dir())
    loads.monthly_load(store, monthly)
    first = rows_of(loads.loaded_transactions(store))
    loads.monthly_load(store, monthly, rerun_from="2023-03")
    assert_same_rows(rows_of(loads.loaded_transactions(store)), first)
    # loading again with everything committed changes nothing
    assert loads.monthly_load(store, monthly) == []


@pytest.mark.parametrize("folder", [sf_dir("sf0.001"), odd_dir()])
def test_monthly_counter_snapshots_match_sequential_model(spark, folder):
    stored = _pandas_rows(folder, "property_store")
    base = {r["outcode"]: r["last_seq"] for r in _pandas_rows(folder, "id_counters")}
    batches = _monthly_batches(folder)
    expected = []
    for i in range(len(batches)):
        _, _, after = run_loads(batches[: i + 1], stored, base)
        kept_any = any(len((r["postcode"] or "").split(" ")[0]) >= 2 for r in batches[i][1])
        if kept_any:
            expected += [(batches[i][0], code, n) for code, n in after.items()]
    assert_same_rows(rows_of(loads.monthly_load_counters_job(spark, folder)), expected)


def test_month_of_known_properties_adds_none(spark, scratch_dir):
    from pyspark.sql import functions as F

    from landbook.operators.numbering import number_within
    from landbook.sources import tables

    assert number_within(spark.createDataFrame([], "g string, v int"), ["g"], ["v"]).count() == 0
    hist = tables.price_paid(spark, sf_dir())
    store = loads.historical_load(spark, hist, scratch_dir + "/store")
    before = store.counters().collect()
    # a made-up month whose sales are all of properties the history holds
    month = (
        hist.where("district = 'KESTRELFORD'")
        .withColumn("batch_month", F.lit("2023-01"))
        .withColumn("received_at", F.lit("2023-02-20 10:00:00").cast("timestamp_ntz"))
    )
    assert loads.monthly_load(store, month) == ["2023-01"]
    assert store.committed_output("properties").where("batch = '2023-01'").count() == 0
    kept = month.where(F.length(F.substring_index(F.coalesce("postcode", F.lit("")), " ", 1)) >= 2)
    assert loads.loaded_transactions(store).where("batch_month = '2023-01'").count() == kept.count()
    assert sorted(store.counters().collect()) == sorted(before)
