"""Column layouts of the price-paid tables.

The landing files carry 16 positional text fields. The raw table stores them untyped
and adds two lineage columns; the models and marts type and extend them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 positional fields of a landing file, in file order.
SOURCE_FIELDS = [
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

KEY = "transaction_id"
# Everything a change row replaces besides the key.
NON_KEY_FIELDS = SOURCE_FIELDS[1:]
LINEAGE = ["_source_file", "_loaded_at"]
RAW_COLUMNS = SOURCE_FIELDS + LINEAGE

# Columns normalised as codes (trim, upper case) and as free text (trim, blank to null).
CODE_COLUMNS = ["postcode", "property_type", "old_new", "duration", "ppd_category_type", "record_status"]
TEXT_COLUMNS = ["paon", "saon", "street", "locality", "town_city", "district", "county"]

# An address is identified by these parts; the street is not one of them.
ADDRESS = ["postcode", "paon", "saon"]

SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SOURCE_FIELDS])

RAW_SCHEMA = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("_source_file", T.StringType()),
        T.StructField("_loaded_at", T.TimestampNTZType()),
    ]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("source_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("file_type", T.StringType()),
        T.StructField("file_checksum", T.StringType()),
        T.StructField("s3_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("started_ts", T.TimestampNTZType()),
        T.StructField("completed_ts", T.TimestampNTZType()),
        T.StructField("updated_ts", T.TimestampNTZType()),
    ]
)
LEDGER_COLUMNS = [f.name for f in LEDGER_SCHEMA.fields]

STAGING_COLUMNS = RAW_COLUMNS

ENRICHED_COLUMNS = [
    "transaction_id",
    "price",
    "date_of_transfer",
    "transaction_year",
    "transaction_month",
    "transaction_month_start",
    "postcode",
    "property_type",
    "property_type_description",
    "old_new",
    "property_age_category",
    "duration",
    "tenure_description",
    "paon",
    "saon",
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "ppd_category_type",
    "record_status",
    "_source_file",
    "_loaded_at",
]

# Descriptive attributes of a property, taken from one of its sales.
PROPERTY_ATTRIBUTES = [
    "street",
    "locality",
    "town_city",
    "district",
    "county",
    "property_type",
    "property_type_description",
    "property_age_category",
    "tenure_description",
]
DIM_PROPERTY_COLUMNS = ["property_key"] + ADDRESS + PROPERTY_ATTRIBUTES

DIM_DATE_COLUMNS = ["date_day", "year", "quarter", "month", "month_name", "week", "day", "day_of_week", "day_name"]

FACT_COLUMNS = [
    "transaction_id",
    "property_key",
    "date_of_transfer",
    "transaction_year",
    "transaction_month",
    "transaction_month_start",
    "price",
    "ppd_category_type",
    "record_status",
    "_source_file",
    "_loaded_at",
]

# Ledger values.
SOURCE_NAME = "PRICE_PAID"
LANDING_PREFIX = "landing/price-paid/"
LANDED, STAGED, LOADED, FAILED = "LANDED", "STAGED", "LOADED", "FAILED"

# What each column of the raw table and the ledger holds.
COLUMN_COMMENTS = {
    "transaction_id": "Sale id given by the publisher",
    "price": "Sale price in pounds, as landed text",
    "date_of_transfer": "Date of the sale, as landed text",
    "postcode": "Postcode at the time of the sale",
    "property_type": "D detached, S semi-detached, T terraced, F flat, O other",
    "old_new": "Y newly built, N established",
    "duration": "Tenure: F freehold, L leasehold",
    "paon": "House number or name",
    "saon": "Flat or unit",
    "street": "Street",
    "locality": "Locality",
    "town_city": "Town or city",
    "district": "District",
    "county": "County",
    "ppd_category_type": "A standard sale, B additional sale",
    "record_status": "A added, C changed, D deleted by a monthly file",
    "_source_file": "Landing path of the file that wrote the row",
    "_loaded_at": "When the row was written",
    "audit_id": "Id of one landing of a file",
    "source_name": "Data source",
    "file_name": "Name of the landed file",
    "file_type": "ANNUAL or MONTHLY",
    "file_checksum": "SHA-256 digest of the content",
    "s3_path": "Storage path of the landed file",
    "status": "LANDED, STAGED, LOADED or FAILED",
    "row_count": "Rows staged from the file",
    "error_message": "Why the load failed",
    "started_ts": "When the file landed",
    "completed_ts": "When the load ended",
    "updated_ts": "When the row last changed",
}
