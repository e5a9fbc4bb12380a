"""Explicit schemas of every table the jobs read or write.

Inputs are always read with these schemas, never inferred, so a file whose
layout drifts fails at the scan instead of silently changing types.
"""

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


# The sixteen fields of a price-paid record, in file order.
RECORD_FIELDS = [
    "transaction_id",
    "price",
    "date_of_transfer",
    "postcode",
    "property_type",
    "old_new",
    "duration",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category_type",
    "record_status",
]

PRICE_PAID = StructType(
    [StructField("transaction_id", StringType(), True), StructField("price", LongType(), True)]
    + _strings(*RECORD_FIELDS[2:])
)

PP_MONTHLY = StructType(
    PRICE_PAID.fields
    + [
        StructField("batch_month", StringType(), True),
        StructField("received_at", TimestampNTZType(), True),
    ]
)

PP_LINES = StructType(
    [
        StructField("source_file", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("line", StringType(), True),
    ]
)

# Value of a staged keyed transaction (the JSON written between the two
# steps of a monthly load).  Date_tran keeps its staged spelling.
STAGED_VALUE = StructType(
    [
        StructField("Tran_uid", StringType(), True),
        StructField("Price", LongType(), True),
    ]
    + _strings(
        "Date_tran",
        "Postcode",
        "PType",
        "Old_New",
        "Duration",
        "Town_City",
        "District",
        "County",
        "PPD_cat",
        "Record_stat",
    )
)

STAGED = StructType(
    [StructField("key", StringType(), True), StructField("value", STAGED_VALUE, True)]
)

PROPERTIES = StructType(
    _strings(
        "PropertyID",
        "Postcode",
        "PAON",
        "SAON",
        "Street",
        "Locality",
        "TownCity",
        "District",
        "County",
    )
)

TRANSACTIONS = StructType(
    _strings("PropertyID", "Tran_uid")
    + [StructField("Price", LongType(), True)]
    + _strings("Date_Tran", "PType", "Old_New", "Duration", "PPD_cat", "Record_stat")
)

COUNTERS = StructType(
    [StructField("outcode", StringType(), True), StructField("last_seq", LongType(), True)]
)

# Address keys that a monthly batch has sales of, with the place fields of the latest one.
USES = StructType(
    _strings(
        "paon", "saon", "street", "locality", "outcode", "Postcode", "TownCity", "District", "County"
    )
)

PROPERTY_COLUMNS = [f.name for f in PROPERTIES.fields]
TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

# Columns of a load's returned transaction rows: the batch they came in and
# the stored transaction fields.
LOADED_TRANSACTION_COLUMNS = ["batch_month"] + TRANSACTION_COLUMNS

__all__ = [
    "COUNTERS",
    "LOADED_TRANSACTION_COLUMNS",
    "PP_LINES",
    "PP_MONTHLY",
    "PRICE_PAID",
    "PROPERTIES",
    "PROPERTY_COLUMNS",
    "RECORD_FIELDS",
    "STAGED",
    "STAGED_VALUE",
    "TRANSACTIONS",
    "TRANSACTION_COLUMNS",
    "USES",
]
