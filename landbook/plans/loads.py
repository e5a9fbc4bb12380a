"""The historical and monthly property loads.

Historical load: read the full price-paid history, keep one region, group the
sales into address-keyed properties, number them within each outward code,
and write the property table, the transaction table and the counters.

Monthly load: read monthly files and the stored state, give sales of known
properties their stored ID, create numbered properties for unseen addresses
continuing from the saved counters, and append.  A load is committed as a
whole once its tables are written (see ``PropertyStore``), so a stopped run
starts again from the last commit and a rerun of a batch replaces its output.

The two loads share one engine (``resolve_batches``); the historical load is a
single batch against an empty store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landbook import schema as S
from landbook.functions.address import has_usable_outcode, with_property_key
from landbook.operators.identity import (
    counter_snapshots,
    resolve_batches,
    settle_properties,
    transactions_with_ids,
    uses_of,
)
from landbook.session import run_dir
from landbook.sources import tables
from landbook.sources.store import HISTORY_BATCH, PropertyStore

# The district and county the scheduled jobs load.
DISTRICT = "KESTRELFORD"
COUNTY = "NORTH KESTRELSHIRE"


@dataclass(frozen=True)
class LoadOptions:
    """Parameters that tell the load variants apart.

    region_column/region_value: exact, case-sensitive filter on 'district' or
        'county'; no column means every row.
    missing_postcode: 'drop' removes sales whose outward code is shorter than
        two characters before matching; 'keep' numbers them under that code
        (IDs such as '-0001' for an empty postcode).
    lookup: 'key' matches stored properties on the address key; 'postcode'
        first restricts them to those whose full postcode occurs in the batch.
    """

    region_column: str | None = "district"
    region_value: str | None = DISTRICT
    missing_postcode: str = "drop"
    lookup: str = "key"


def prepare_sales(raw: DataFrame, opts: LoadOptions, batch: str | None = None) -> DataFrame:
    """Filter and key raw price-paid rows into the engine's sales frame.

    ``batch`` sets one batch id for every row; without it the rows' own
    ``batch_month`` is the batch.
    """
    df = raw
    if opts.region_column:
        df = df.where(F.col(opts.region_column) == F.lit(opts.region_value))
    df = with_property_key(df)
    if opts.missing_postcode == "drop":
        df = df.where(has_usable_outcode())
    elif opts.missing_postcode != "keep":
        raise ValueError("missing_postcode must be 'drop' or 'keep'")
    if batch is not None:
        df = df.withColumn("batch", F.lit(batch))
    else:
        df = df.withColumn("batch", F.col("batch_month"))
    return df


def write_batches(
    store: PropertyStore, sales: DataFrame, batches: list[str], lookup: str = "key", keep_ids: bool = False
) -> str:
    """Write the tables of ``batches`` as a new attempt, which counts once it is committed.

    Keys and numbers continue from all other committed batches, earlier or
    later ones, so no number is given twice whatever the order of loading.
    With ``keep_ids`` they also continue from earlier editions of
    ``batches``, and the attempt holds the created properties of all months:
    those whose key some month still uses.
    """
    sales = sales.where(F.col("batch").isin(batches))
    committed = store.committed_batches()
    others = [b for b in committed if b not in batches]
    months = [b for b in store.committed_batches("properties") if b != HISTORY_BATCH and (keep_ids or b in others)]
    stored = store.properties([b for b in others if b == HISTORY_BATCH])
    created = store.committed_output("properties", months)
    # a withdrawn batch has left the others, but its numbers stay taken
    counted = [b for b in store.committed_batches("counters") if keep_ids or b not in committed or b in others]
    counters = store.counters(counted)
    new_props, key_ids, numbered = resolve_batches(sales, stored, counters, lookup, created)

    attempt, uses = store.new_attempt(), uses_of(key_ids)
    if keep_ids:
        known = store.committed_output("uses", [b for b in others if b != HISTORY_BATCH])
        new_props = settle_properties(created.unionByName(new_props), uses.unionByName(known))
    store.write(attempt, "properties", new_props)
    store.write(attempt, "transactions", transactions_with_ids(sales, key_ids))
    store.write(attempt, "counters", counter_snapshots(counters, numbered, batches))
    if batches != [HISTORY_BATCH]:
        store.write(attempt, "uses", uses)
    return attempt


def load_batches(
    store: PropertyStore,
    sales: DataFrame,
    lookup: str = "key",
    rerun_from: str | None = None,
    batches: list[str] | None = None,
    keep_ids: bool = False,
) -> list[str]:
    """Load every batch of ``sales`` that the store has not committed.

    ``rerun_from`` loads that batch and all later ones again even if they
    were committed.  If ``sales`` has every batch that was loaded since, they
    are all loaded anew and numbered as by one ordered load.  If not, or with
    ``keep_ids``, only the given batches are replaced: every key keeps its ID,
    new ones are numbered from the counters as they stand, and no other
    batch's sales change.  ``batches`` names the batch ids when the caller
    knows them; otherwise they are read from ``sales`` (one small distinct
    query: a batch is a month of data).  Returns the batch ids loaded.
    """
    if batches is None:
        batches = [r["batch"] for r in sales.select("batch").distinct().collect()]
    committed = store.committed_batches()
    todo = {b for b in batches if b not in committed or (rerun_from is not None and b >= rerun_from)}
    if not todo:
        return []
    since = set(store.loaded_since(todo))
    keep_ids = (keep_ids and bool(since)) or not since <= set(batches)
    if not keep_ids:
        todo |= since
    attempt = write_batches(store, sales, sorted(todo), lookup, keep_ids)
    settled = set(committed) - todo - {HISTORY_BATCH} if keep_ids else ()
    store.commit(attempt, sorted(todo), sorted(settled))
    return sorted(todo)


# -- library entry points ---------------------------------------------------


def historical_load(
    spark: SparkSession, history: DataFrame, root: str, opts: LoadOptions | None = None
) -> PropertyStore:
    """Full load of ``history`` into a new store at ``root``."""
    opts = opts or LoadOptions()
    store = PropertyStore(spark, root)
    load_batches(store, prepare_sales(history, opts, batch=HISTORY_BATCH), batches=[HISTORY_BATCH])
    return store


def monthly_load(store: PropertyStore, monthly: DataFrame, opts: LoadOptions | None = None,
                 rerun_from: str | None = None) -> list[str]:
    """Append the monthly batches of ``monthly`` (one per batch_month)."""
    opts = opts or LoadOptions()
    # months without any sale to load count as loaded too
    months = [r["batch_month"] for r in monthly.select("batch_month").distinct().collect()]
    return load_batches(store, prepare_sales(monthly, opts), opts.lookup, rerun_from, months)


def reload_months(store: PropertyStore, monthly: DataFrame, opts: LoadOptions | None = None) -> list[str]:
    """Replace months by their corrected files, given only these, however long ago they were loaded.

    Known addresses keep their IDs, those of the faulty edition too, and
    properties that no month uses any more leave the store.
    """
    opts = opts or LoadOptions()
    months = [r["batch_month"] for r in monthly.select("batch_month").distinct().collect()]
    return load_batches(store, prepare_sales(monthly, opts), opts.lookup, min(months, default=None), months, True)


def withdraw_months(store: PropertyStore, months: list[str]) -> list[str]:
    """Take the sales of ``months`` back out of the store; returns the months that it held.

    Created properties stay as long as another month has their address, and
    keep their ID; the counters stay too.  All of it counts from one commit
    on, so a withdrawal that stopped can be run again.
    """
    gone = [b for b in store.committed_batches() if b in months and b != HISTORY_BATCH]
    if not gone:
        return []
    left = [b for b in store.committed_batches() if b not in gone and b != HISTORY_BATCH]
    created = store.committed_output("properties", [*gone, *left])
    attempt = store.new_attempt()
    store.write(attempt, "properties", settle_properties(created, store.committed_output("uses", left)))
    store.commit(attempt, settled=left, withdrawn=gone)
    return gone


def loaded_transactions(store: PropertyStore, batch_month: bool = True) -> DataFrame:
    """Transactions the store's own batches wrote, with their batch month."""
    tx = store.committed_output("transactions")
    month = F.col("batch") if batch_month else F.lit(None).cast("string")
    return tx.select(month.alias("batch_month"), *S.TRANSACTION_COLUMNS)


def stored_properties(store: PropertyStore) -> DataFrame:
    """Properties the store's own batches created."""
    return store.committed_output("properties").select(*S.PROPERTY_COLUMNS)


# -- jobs over a folder of input tables ---------------------------------------


def _history_job(spark: SparkSession, folder: str, job: str, opts: LoadOptions) -> PropertyStore:
    return historical_load(spark, tables.price_paid(spark, folder), run_dir(spark, job), opts)


def district_properties_job(spark: SparkSession, folder: str) -> DataFrame:
    """Properties of the district with their ID and latest postcode."""
    store = _history_job(spark, folder, "district_properties", LoadOptions())
    return stored_properties(store).select("PropertyID", "Postcode", "PAON", "SAON", "Street", "Locality")


def historical_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full historical load of the district; returns the property table."""
    return stored_properties(_history_job(spark, folder, "historical_load", LoadOptions()))


def historical_load_transactions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Full historical load of the district; returns the transaction table."""
    store = _history_job(spark, folder, "historical_load", LoadOptions())
    return loaded_transactions(store).drop("batch_month")


def historical_load_county_job(spark: SparkSession, folder: str) -> DataFrame:
    """Historical load filtered on county, keeping sales without a postcode."""
    opts = LoadOptions(region_column="county", region_value=COUNTY, missing_postcode="keep")
    return stored_properties(_history_job(spark, folder, "historical_load_county", opts))


def historical_load_all_regions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Historical load of every region: the national property table."""
    opts = LoadOptions(region_column=None, region_value=None)
    return stored_properties(_history_job(spark, folder, "historical_load_all_regions", opts))


def seeded_store(spark: SparkSession, folder: str, job: str, root: str | None = None) -> PropertyStore:
    """A store, new or at ``root``, whose base state is the stored tables in ``folder``."""
    return PropertyStore(
        spark,
        root or run_dir(spark, job),
        base_properties=tables.property_store(spark, folder),
        base_transactions=tables.transaction_store(spark, folder),
        base_counters=tables.id_counters(spark, folder),
    )


def _monthly_job(spark: SparkSession, folder: str, job: str, opts: LoadOptions) -> DataFrame:
    store = seeded_store(spark, folder, job)
    monthly_load(store, tables.pp_monthly(spark, folder), opts)
    return loaded_transactions(store)


def monthly_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly batches in order against the stored properties and counters."""
    return _monthly_job(spark, folder, "monthly_load", LoadOptions())


def monthly_load_keep_missing_postcode_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly load that numbers sales without a postcode under code ''."""
    return _monthly_job(
        spark, folder, "monthly_load_keep_missing_postcode", LoadOptions(missing_postcode="keep")
    )


def monthly_load_postcode_lookup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly load whose store lookup is limited to the batch's postcodes."""
    return _monthly_job(spark, folder, "monthly_load_postcode_lookup", LoadOptions(lookup="postcode"))


def historical_load_counters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counters saved by the district's full load: highest number per outward code."""
    store = _history_job(spark, folder, "historical_load_counters", LoadOptions())
    return store.committed_output("counters").select("outcode", "last_seq")


def monthly_load_counters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counter snapshots saved after each monthly batch of the district.

    Every snapshot holds every outward code known so far, so a load can
    restart from any committed batch.
    """
    store = seeded_store(spark, folder, "monthly_load_counters")
    monthly_load(store, tables.pp_monthly(spark, folder), LoadOptions())
    return store.committed_output("counters").select(F.col("batch").alias("batch_month"), "outcode", "last_seq")


def history_then_months_job(spark: SparkSession, folder: str) -> DataFrame:
    """History of the district, then every monthly batch; final properties."""
    store = _history_job(spark, folder, "history_then_months", LoadOptions())
    monthly_load(store, tables.pp_monthly(spark, folder), LoadOptions())
    return stored_properties(store)


def withdraw_batch_job(spark: SparkSession, folder: str, month: str = "2023-03") -> DataFrame:
    """Load all months, take one back out, and return the created properties that stay."""
    store = seeded_store(spark, folder, "withdraw_batch")
    monthly_load(store, tables.pp_monthly(spark, folder))
    withdraw_months(store, [month])
    created = store.committed_output("properties")
    return created.select(*S.PROPERTY_COLUMNS, F.col("batch").alias("batch_month"))
