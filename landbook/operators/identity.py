"""Property identity: which sales are one property and which ID it carries.

The loads work on a *sales frame*: cleaned key parts (``KEY``), the batch the
sale came in (``batch``, ordered), and the sale fields.  Batches are resolved
together in one pass that gives the same IDs as loading them one after the
other:

* a key known to the store keeps its stored ID (the highest number when it
  has several);
* any other key becomes a new property in the first batch where it is not
  matched, and later batches reuse that ID;
* new properties are numbered within their outward code by (batch, earliest
  sale date in that batch, paon, saon, street, locality), continuing from the
  saved counter.  Counters only grow by the number of new properties, so one
  numbering over all batches equals one numbering per batch.

Every step is a grouped aggregate or an equi-join on the key, planned by
Catalyst with partial aggregation; the numbering is skew-safe
(``number_within``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landbook.functions.address import (
    KEY,
    format_property_id,
    id_number,
    id_rank,
    recency,
    with_stored_key,
)
from landbook.operators.numbering import number_within
from landbook.session import checkpointed

# Sale fields carried to the property row from the property's latest sale.
LATEST_ATTRS = ["postcode", "town_city", "district", "county"]


def key_batch_summary(sales: DataFrame) -> DataFrame:
    """One row per (key, batch): earliest sale date and latest sale's place.

    The place fields come together from the sale with the greatest
    (date_of_transfer, transaction_id, place fields), so they never mix two
    sales and do not depend on the order of rows.
    """
    return sales.groupBy(*KEY, "batch").agg(
        F.min("date_of_transfer").alias("first_date"),
        F.max_by(F.struct(*LATEST_ATTRS), F.struct(recency(), *LATEST_ATTRS)).alias("latest"),
    )


def best_stored_ids(stored: DataFrame, by: list[str]) -> DataFrame:
    """One stored ID per group: the highest number, ties to the greatest text."""
    return stored.groupBy(*by).agg(
        F.max_by("PropertyID", id_rank("PropertyID")).alias("stored_id")
    )


def stored_key_ids(stored_properties: DataFrame) -> DataFrame:
    """Key parts and ID of every stored property row."""
    return with_stored_key(stored_properties).select(*KEY, "PropertyID", "Postcode")


def stored_candidates(
    stored_properties: DataFrame,
    sales: DataFrame,
    lookup: str,
    batch_keys: DataFrame | None = None,
    created: DataFrame | None = None,
) -> tuple[DataFrame, list[str]]:
    """Stored IDs a sale may match, and the columns to join them on.

    ``lookup="key"`` matches on the address key alone.  ``lookup="postcode"``
    first keeps, per batch, only stored properties whose full postcode occurs
    among that batch's sales (a semi-join on the batch's postcode list).
    Properties that earlier monthly loads ``created`` match on the key alone.
    """
    keyed = stored_key_ids(stored_properties)
    if batch_keys is None:
        batch_keys = sales
    if lookup == "key":
        if created is not None:
            keyed = keyed.unionByName(stored_key_ids(created))
        # Semi-join reduction: only stored rows whose key occurs among the
        # sales are grouped, so a monthly run does not shuffle the whole
        # store; the distinct batch keys are small and adaptive execution
        # broadcasts them once their size is measured.
        batch_keys = batch_keys.select(*KEY).distinct()
        return best_stored_ids(keyed.join(batch_keys, KEY, "left_semi"), KEY), KEY
    if lookup != "postcode":
        raise ValueError(f"lookup must be 'key' or 'postcode', not {lookup!r}")
    batch_postcodes = (
        sales.where(F.col("postcode") != "")
        .select("batch", F.col("postcode").alias("Postcode"))
        .distinct()
    )
    on = [*KEY, "batch"]
    found = keyed.join(batch_postcodes, "Postcode").select(*on, "PropertyID")
    if created is not None:
        again = stored_key_ids(created).join(batch_keys.select(*on).distinct(), KEY)
        found = found.unionByName(again.select(*on, "PropertyID"))
    return best_stored_ids(found, on), on


def _higher_id(a: Column, b: Column) -> Column:
    """The ID with the higher number (ties: greater text); NULLs lose."""
    a_wins = (id_number(a) > id_number(b)) | ((id_number(a) == id_number(b)) & (a > b))
    return F.when(b.isNull(), a).when(a.isNull(), b).when(a_wins, a).otherwise(b)


def resolve_batches(
    sales: DataFrame,
    stored_properties: DataFrame,
    counters: DataFrame,
    lookup: str = "key",
    created_properties: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Match and number all batches of ``sales`` against the stored state.

    Returns ``(new_properties, key_ids, numbered)``:

    * ``new_properties``: property rows to append, with ``batch``;
    * ``key_ids``: (KEY, batch, PropertyID, latest) for every key of every batch;
    * ``numbered``: new keys with their outward code, batch and ``seq``,
      from which counters are advanced.
    """
    summary = checkpointed(key_batch_summary(sales))
    candidates, on = stored_candidates(stored_properties, sales, lookup, summary, created_properties)
    kb = summary.join(candidates, on, "left")

    first_new = (
        kb.where(F.col("stored_id").isNull())
        .groupBy(*KEY)
        .agg(F.min("batch").alias("new_batch"))
    )
    fresh = kb.join(first_new, KEY).where(F.col("batch") == F.col("new_batch"))
    numbered = number_within(
        fresh.select(*KEY, "batch", "first_date", "latest"),
        ["outcode"],
        ["batch", "first_date", "paon", "saon", "street", "locality"],
    )
    base = counters.select("outcode", F.col("last_seq").alias("_base"))
    numbered = (
        numbered.join(base, "outcode", "left")
        .withColumn("seq", F.coalesce("_base", F.lit(0)) + F.col("rn"))
        .withColumn("created_id", format_property_id("outcode", "seq"))
        .drop("_base", "rn")
    )

    new_properties = numbered.select(
        F.col("created_id").alias("PropertyID"),
        F.col("latest.postcode").alias("Postcode"),
        F.col("paon").alias("PAON"),
        F.col("saon").alias("SAON"),
        F.col("street").alias("Street"),
        F.col("locality").alias("Locality"),
        F.col("latest.town_city").alias("TownCity"),
        F.col("latest.district").alias("District"),
        F.col("latest.county").alias("County"),
        "batch",
    )

    created = numbered.select(*KEY, F.col("batch").alias("new_batch"), "created_id")
    stored_id, created_id = F.col("stored_id"), F.col("created_id")
    key_ids = kb.join(created, KEY, "left").select(
        *KEY,
        "batch",
        "latest",
        F.when(created_id.isNull() | (F.col("batch") < F.col("new_batch")), stored_id)
        .when(F.col("batch") == F.col("new_batch"), created_id)
        .otherwise(_higher_id(stored_id, created_id))
        .alias("PropertyID"),
    )
    return new_properties, key_ids, numbered.select("outcode", "batch", "seq")


def uses_of(key_ids: DataFrame) -> DataFrame:
    """The address keys of every batch with their latest place, as the store keeps them."""
    place = {"Postcode": "postcode", "TownCity": "town_city", "District": "district", "County": "county"}
    return key_ids.select(*KEY, *[F.col(f"latest.{c}").alias(name) for name, c in place.items()], "batch")


def settle_properties(created: DataFrame, uses: DataFrame) -> DataFrame:
    """The ``created`` properties whose key is still used, with the first batch that uses it.

    Their place fields come from that batch; their IDs stay.
    """
    place = ["Postcode", "TownCity", "District", "County"]
    first = uses.groupBy(*KEY).agg(F.min_by(F.struct("batch", *place), "batch").alias("first"))
    keyed = with_stored_key(created.select("PropertyID", "PAON", "SAON", "Street", "Locality", "Postcode"))
    return keyed.drop("Postcode").join(first, KEY).select("PropertyID", "PAON", "SAON", "Street", "Locality", "first.*")


def counter_snapshots(counters: DataFrame, numbered: DataFrame, batches: list[str]) -> DataFrame:
    """Full counters snapshot after each batch, with a ``batch`` column.

    A snapshot holds every outward code: untouched codes carry over, touched
    ones hold the highest number issued so far.  Each base counter and each
    batch's highest issued number is copied to its own and every later
    batch of the run (``batches`` is the short list of batch ids), then one
    aggregate takes the maximum per (outcode, batch).
    """
    run = F.array(*[F.lit(b) for b in batches])
    base = counters.select("outcode", "last_seq", F.lit(batches[0]).alias("from_batch"))
    issued = numbered.groupBy("outcode", F.col("batch").alias("from_batch")).agg(
        F.max("seq").alias("last_seq")
    )
    spread = base.unionByName(issued).select(
        "outcode",
        "last_seq",
        F.explode(F.filter(run, lambda b: b >= F.col("from_batch"))).alias("batch"),
    )
    return spread.groupBy("outcode", "batch").agg(F.max("last_seq").alias("last_seq"))


def transactions_with_ids(sales: DataFrame, key_ids: DataFrame) -> DataFrame:
    """Every sale with its PropertyID, in the stored transaction layout."""
    return sales.join(key_ids.drop("latest"), [*KEY, "batch"]).select(
        "PropertyID",
        F.col("transaction_id").alias("Tran_uid"),
        F.col("price").alias("Price"),
        F.col("date_of_transfer").alias("Date_Tran"),
        F.col("property_type").alias("PType"),
        F.col("old_new").alias("Old_New"),
        F.col("duration").alias("Duration"),
        F.col("ppd_category_type").alias("PPD_cat"),
        F.col("record_status").alias("Record_stat"),
        "batch",
    )
