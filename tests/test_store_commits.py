"""Reloads, stops and months out of order leave the store as one ordered load would."""

import pytest
from conftest import assert_same_rows, odd_dir, rows_of, sf_dir
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.operators.identity import stored_key_ids
from landbook.plans import loads
from landbook.sources import tables
from landbook.sources.store import PropertyStore


def sales(spark, *rows):
    """Made-up sales: (transaction id, month of the batch, house, inward code)."""
    made = []
    for tran, month, house, inward in rows:
        r = dict.fromkeys(S.PP_MONTHLY.names)
        r |= {"transaction_id": tran, "batch_month": month, "paon": house, "postcode": f"AB1 {inward}", "price": 1}
        r |= {"date_of_transfer": f"{month}-01 00:00", "district": loads.DISTRICT, "street": "ELM ROW", "record_status": "A"}
        made.append(tuple(r[c] for c in S.PP_MONTHLY.names))
    return spark.createDataFrame(made, S.PP_MONTHLY)


JANUARY, FEBRUARY = ("a", "2023-01", "1", "1AA"), ("b", "2023-02", "2", "1AA")
LATE = ("c", "2023-01", "2", "1AA")


def content(store):
    return [rows_of(store.committed_output(t)) for t in ("properties", "transactions", "counters", "uses")]


def assert_same_store(a, b):
    for x, y in zip(content(a), content(b)):
        assert_same_rows(x, y)


def test_reload_with_late_record_leaves_nothing_stale(spark, scratch_dir):
    store, single = (PropertyStore(spark, f"{scratch_dir}/{n}") for n in "ab")
    loads.monthly_load(store, sales(spark, JANUARY, FEBRUARY))
    everything = sales(spark, JANUARY, FEBRUARY, LATE)
    before = content(store)
    loads.write_batches(store, loads.prepare_sales(everything, loads.LoadOptions()), ["2023-01", "2023-02"])
    assert content(PropertyStore(spark, store.root)) == before  # a reload that stopped is not seen
    loads.monthly_load(store, everything, rerun_from="2023-01")
    loads.monthly_load(single, everything)
    assert_same_store(store, single)


def moved(spark, folder, compact):
    """A store whose March is reloaded after a faulty first edition, with its sales and new properties before."""
    store, monthly = loads.seeded_store(spark, folder, "moved"), tables.pp_monthly(spark, folder)
    here = F.col("batch_month") == "2023-03"
    loads.monthly_load(store, monthly.withColumn("saon", F.when(here, F.lit("")).otherwise(F.col("saon"))))
    before = rows_of(loads.loaded_transactions(store))
    created = stored_key_ids(store.committed_output("properties")).collect()
    if compact:
        store.copy_to(store)
    assert loads.reload_months(store, monthly.where(here)) == ["2023-03"]
    return store, monthly, before, created


@pytest.mark.parametrize("folder", [sf_dir(), odd_dir()])
def test_one_month_is_replaced_alone(spark, folder):
    store, monthly, before, created = moved(spark, folder, compact=False)
    after = rows_of(loads.loaded_transactions(store))
    others = lambda rows: [r for r in rows if r[0] != "2023-03"]
    assert_same_rows(others(after), others(before))
    assert loads.loaded_transactions(store).join(store.properties(), "PropertyID", "left_anti").count() == 0
    _check_reload(spark, folder, monthly, created, after)
    loads.reload_months(store, monthly.where("batch_month = '2023-03'"))
    assert_same_rows(rows_of(loads.loaded_transactions(store)), after)
    compacted = moved(spark, folder, compact=True)[0]
    months = loads.loaded_transactions(compacted).where("batch_month != '0000-00'")  # the base state is in the snapshot too
    assert_same_rows(rows_of(months), after)
    assert_same_rows(rows_of(compacted.properties()), rows_of(store.properties()))


def _check_reload(spark, folder, monthly, created, after):
    """Work out the IDs of the reloaded month one key after another."""
    keyed = lambda df: [r.asDict() for r in loads.prepare_sales(df, loads.LoadOptions()).collect()]
    key = lambda r: tuple(r[c] for c in ("paon", "saon", "street", "locality", "outcode"))
    number = lambda pid: (int(pid.rsplit("-", 1)[1]), pid)
    ids, last = {}, {r["outcode"]: r["last_seq"] for r in tables.id_counters(spark, folder).collect()}
    for r in stored_key_ids(tables.property_store(spark, folder)).collect():
        ids[key(r)] = max(ids.get(key(r), r["PropertyID"]), r["PropertyID"], key=number)
    for r in created:
        ids[key(r)] = r["PropertyID"]
        last[r["outcode"]] = max(last.get(r["outcode"], 0), number(r["PropertyID"])[0])
    month = keyed(monthly.where("batch_month = '2023-03'"))
    new = {}
    for r in month:
        if key(r) not in ids:
            new[key(r)] = min(new.get(key(r), "9"), r["date_of_transfer"])
    for k in sorted(new, key=lambda k: (new[k], k)):
        last[k[4]] = last.get(k[4], 0) + 1
        ids[k] = f"{k[4]}-{last[k[4]]:04d}"
    expected = sorted((ids[key(r)], r["transaction_id"]) for r in month)
    assert sorted((r[1], r[2]) for r in after if r[0] == "2023-03") == expected


def test_withdrawn_month(spark, scratch_dir):
    march = [("m", "2023-03", "1", "1AA"), ("n", "2023-03", "2", "9ZZ"), ("o", "2023-03", "4", "1AA")]
    store, never = (PropertyStore(spark, f"{scratch_dir}/{n}") for n in "ab")
    loads.monthly_load(store, sales(spark, JANUARY, LATE, ("x", "2023-02", "3", "1AA"), *march))
    loads.monthly_load(never, sales(spark, JANUARY, LATE, ("x", "2023-02", "3", "1AA")))
    assert loads.withdraw_months(store, ["2023-03"]) == ["2023-03"]
    assert loads.withdraw_months(store, ["2023-03"]) == []
    assert content(store)[:2] == content(never)[:2]
    # the earlier month goes: house 2 is kept by no other one, house 1 by January's own sale alone
    assert loads.withdraw_months(store, ["2023-02"]) == ["2023-02"]
    store.copy_to(store)
    assert {r["PAON"]: r["PropertyID"] for r in store.properties().collect()} == {"1": "AB1-0001", "2": "AB1-0002"}
    # numbers that withdrawn months issued are not given again, and the month can come back
    loads.monthly_load(store, sales(spark, *march))
    ids = {r["Tran_uid"]: r["PropertyID"] for r in loads.loaded_transactions(store).collect()}
    assert ids == {"a": "AB1-0001", "c": "AB1-0002", "m": "AB1-0001", "n": "AB1-0002", "o": "AB1-0005"}
    loads.withdraw_months(store, ["2023-01"])
    left = {r["PropertyID"]: (r["Postcode"], r["batch"]) for r in store.committed_output("properties").collect()}
    assert left == {"AB1-0001": ("AB1 1AA", "2023-03"), "AB1-0002": ("AB1 9ZZ", "2023-03"), "AB1-0005": ("AB1 1AA", "2023-03")}


def test_month_loaded_out_of_order_is_reloaded_after_compaction(spark, scratch_dir):
    store = PropertyStore(spark, scratch_dir)
    loads.monthly_load(store, sales(spark, FEBRUARY))
    loads.monthly_load(store, sales(spark, JANUARY, LATE))
    store.copy_to(store)
    loads.monthly_load(store, sales(spark, ("e", "2023-02", "5", "1AA")), rerun_from="2023-02")
    ids = {r["Tran_uid"]: r["PropertyID"] for r in loads.loaded_transactions(store).collect()}
    assert ids == {"a": "AB1-0002", "c": "AB1-0001", "e": "AB1-0003"}
    assert {r["PropertyID"] for r in store.properties().collect()} == set(ids.values())


def test_earlier_month_loaded_later_gets_new_numbers(spark, scratch_dir):
    store = PropertyStore(spark, scratch_dir)
    loads.monthly_load(store, sales(spark, FEBRUARY))
    loads.monthly_load(store, sales(spark, JANUARY, LATE))
    ids = {r["Tran_uid"]: r["PropertyID"] for r in loads.loaded_transactions(store).collect()}
    assert ids == {"b": "AB1-0001", "a": "AB1-0002", "c": "AB1-0001"}


@pytest.mark.parametrize("lookup", ["key", "postcode"])
def test_month_by_month_equals_all_at_once(spark, scratch_dir, lookup):
    rows = [JANUARY, ("d", "2023-02", "1", "9ZZ"), ("e", "2023-03", "3", "1AA")]
    opts = loads.LoadOptions(lookup=lookup)
    one, many = (PropertyStore(spark, f"{scratch_dir}/{n}") for n in "ab")
    loads.monthly_load(one, sales(spark, *rows), opts)
    for row in rows:
        loads.monthly_load(many, sales(spark, row), opts)
    assert_same_store(one, many)


def test_known_properties_without_counters_and_months_without_sales(spark, scratch_dir):
    known = spark.createDataFrame([("AB1-0007", "AB1 1AA", "1", "", "ELM ROW", "", "", "", "")], S.PROPERTIES)
    store = PropertyStore(spark, scratch_dir, base_properties=known)
    assert loads.monthly_load(store, sales(spark, JANUARY)) == ["2023-01"]
    assert [r["PropertyID"] for r in loads.loaded_transactions(store).collect()] == ["AB1-0007"]
    elsewhere = sales(spark, FEBRUARY).replace(loads.DISTRICT, "ELSEWHERE", "district")
    assert loads.monthly_load(store, elsewhere) == ["2023-02"]
    assert loads.monthly_load(store, elsewhere) == []
