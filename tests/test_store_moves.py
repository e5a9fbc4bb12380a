"""Loads from delivered lines, snapshots of the store and copies in other formats."""

import pytest
from conftest import assert_same_rows, check_against_sql, odd_dir, rows_of, sf_dir
from test_store_commits import FEBRUARY, JANUARY, LATE, sales

from landbook.plans import loads, store_moves
from landbook.plans.oracles import sql_for
from landbook.sources.store import PropertyStore


def lines(spark, **files):
    rows = [(name.replace("_", "-"), n, line) for name, held in files.items() for n, line in enumerate(held, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


@pytest.mark.parametrize("storage", ["parquet", "orc", "json"])
def test_loads_continue_from_a_snapshot(spark, scratch_dir, storage):
    base = spark.createDataFrame([("AB1", 7)], "outcode string, last_seq long")
    plain = PropertyStore(spark, f"{scratch_dir}/plain", base_counters=base)
    moved = PropertyStore(spark, f"{scratch_dir}/moved", base_counters=base)
    for store in (plain, moved):
        loads.monthly_load(store, sales(spark, JANUARY))
    target = moved if storage == "parquet" else PropertyStore(spark, f"{scratch_dir}/{storage}", format=storage)
    for _ in range(2):  # a second copy replaces the first
        moved.copy_to(target)
    for store in (plain, target):
        loads.monthly_load(store, sales(spark, FEBRUARY, LATE[:1] + ("2023-02",) + LATE[2:]))
    for table in ("properties", "transactions", "counters"):
        assert_same_rows(rows_of(getattr(target, table)()), rows_of(getattr(plain, table)()))


@pytest.mark.parametrize("folder", [sf_dir(), odd_dir()], ids=["sf0.001", "odd"])
def test_compaction_and_migration_lose_nothing(spark, folder):
    added = f"SELECT * EXCLUDE (batch_month) FROM ({sql_for('monthly_load')})"
    check_against_sql(store_moves.store_compaction_job(spark, folder), folder, f"FROM transaction_store UNION ALL {added}")
    found = store_moves.store_migration_job(spark, folder).collect()
    assert len(found) == 6 and all(r["n_rows"] and not r["n_missing"] and not r["n_extra"] for r in found)


def test_comparison_counts_repeats(spark):
    a, b = (spark.createDataFrame([(x,) for x in rows], "x string") for rows in (["a", "a", None, ""], ["a", None, None, "b"]))
    assert tuple(store_moves.compare_copy(a, b).first()) == (4, 2, 2)
