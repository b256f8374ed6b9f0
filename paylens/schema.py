"""Column names, value domains and declared schemas of the payment tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven columns every transaction table carries, in the order reports and checks use.
TRANSACTION_COLUMNS = (
    "tx_id",
    "merchant_id",
    "channel",
    "country",
    "amount",
    "status",
    "tx_timestamp",
)

# Lineage columns of a landed line: the file, the line within it and the landing time.
LINEAGE_COLUMNS = ("descriptor", "src_file", "src_line", "landed_at")

RAW_COLUMNS = TRANSACTION_COLUMNS + LINEAGE_COLUMNS

# Feed order of landed lines: file name (names sort in landing order), then line number.
FEED_ORDER = ("src_file", "src_line")

# Allowed channels and statuses, and the defaults that replace anything else.
CHANNELS = ("WEB", "APP", "POS")
DEFAULT_CHANNEL = "WEB"
STATUSES = ("APPROVED", "DECLINED", "REFUNDED", "CHARGEBACK")
DEFAULT_STATUS = "DECLINED"
DEFAULT_COUNTRY = "CO"

APPROVED, DECLINED, REFUNDED, CHARGEBACK = STATUSES
# Statuses whose amount counts as lost money.
LOSS_STATUSES = (REFUNDED, CHARGEBACK)

# Home countries of the operation, used as matrix columns.
HOME_COUNTRIES = ("CO", "MX", "CL", "PE", "AR")

# Amount bounds kept by cleaning (inclusive).
CLEAN_AMOUNT_MIN = 0.0
CLEAN_AMOUNT_MAX = 10000.0

RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TRANSACTION_COLUMNS]
    + [
        T.StructField("descriptor", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("tx_id", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("tx_timestamp", T.TimestampNTZType()),
        T.StructField("descriptor", T.StringType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Operations-case states that mean somebody still has to act.
OPEN_CASE_STATES = ("OPEN", "PENDING", "IN_REVIEW")
CLOSED_CASE_STATES = ("RESOLVED", "CLOSED")
