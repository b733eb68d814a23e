"""Table schemas and the fixed business values of the transaction tables.

Everything the jobs agree on lives here: column lists in table order, the
Spark types of every table, the accepted transaction types, the amount
category thresholds and the text tokens that count as a missing value.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

# The eleven data columns of one transaction line, in file and table order.
DATA_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameorig",
    "oldbalanceorg",
    "newbalanceorig",
    "namedest",
    "oldbalancedest",
    "newbalancedest",
    "isfraud",
    "isflaggedfraud",
]

INT_COLUMNS = ["step", "isfraud", "isflaggedfraud"]
MONEY_COLUMNS = ["amount", "oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest"]
TEXT_COLUMNS = ["type", "nameorig", "namedest"]
BALANCE_COLUMNS = ["oldbalanceorg", "newbalanceorig", "oldbalancedest", "newbalancedest"]

LANDING_COLUMNS = ["id", *DATA_COLUMNS, "batch_id", "loaded_at"]
ENRICHED_COLUMNS = [
    "balance_change_orig",
    "balance_change_dest",
    "transaction_hour",
    "transaction_day",
    "amount_category",
]
SNAPSHOT_COLUMNS = [*LANDING_COLUMNS, *ENRICHED_COLUMNS]

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", MONEY),
        T.StructField("nameorig", T.StringType()),
        T.StructField("oldbalanceorg", MONEY),
        T.StructField("newbalanceorig", MONEY),
        T.StructField("namedest", T.StringType()),
        T.StructField("oldbalancedest", MONEY),
        T.StructField("newbalancedest", MONEY),
        T.StructField("isfraud", T.IntegerType()),
        T.StructField("isflaggedfraud", T.IntegerType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

SNAPSHOT_SCHEMA = T.StructType(
    [
        *LANDING_SCHEMA.fields,
        T.StructField("balance_change_orig", T.DecimalType(19, 2)),
        T.StructField("balance_change_dest", T.DecimalType(19, 2)),
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("transaction_day", T.LongType()),
        T.StructField("amount_category", T.StringType()),
    ]
)

# Raw export lines: every field is text, column names keep the export's case.
RAW_DATA_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

# High-water mark saves: one row per save of a named cursor.
MARK_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("expression", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("modified_time", T.TimestampNTZType()),
        T.StructField("seq", T.LongType()),
    ]
)

# Run history as events: one row per recorded state change of a run.
RUN_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("job_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("event_at", T.TimestampNTZType()),
        T.StructField("duration_sec", T.DecimalType(10, 2)),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("error_text", T.StringType()),
    ]
)

RUN_STATE_COLUMNS = [
    "id",
    "job_type",
    "status",
    "started_at",
    "finished_at",
    "duration_sec",
    "rows_read",
    "rows_written",
    "error_text",
]

# The transaction types the transform accepts, exactly as written (case and
# spaces matter).
TRANSACTION_TYPES = ["CASH_IN", "CASH_OUT", "DEBIT", "PAYMENT", "TRANSFER"]

# Amount categories: an amount below a bound gets that bound's label; an
# amount at or above the last bound is "Massive".
AMOUNT_CATEGORY_BOUNDS = [(1000, "Small"), (10000, "Medium"), (200000, "Large")]
AMOUNT_CATEGORY_TOP = "Massive"

# Hourly steps per simulated day.
STEPS_PER_DAY = 24

# Declared landing-table string limits, in characters.
TYPE_MAX_CHARS = 32
NAME_MAX_CHARS = 64

# Field texts read as a missing value by the ingest parser (whole field,
# case-sensitive), as listed for pandas read_csv's default NA values.
NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Text stored for a missing name or type.
MISSING_TEXT = "nan"

# Default mark names of the two incremental cursors.
STEP_MARK = "txn_step_mark"
RELOADED_STEP_MARK = "txn_step_mark_reloaded"
ID_MARK = "txn_id_mark"
