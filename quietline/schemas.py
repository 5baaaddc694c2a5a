"""Declared schemas of the raw inputs and of every table the job writes.

Inputs are read against these schemas (names resolve without regard to case);
outputs are produced in exactly this column order and these types.
"""

from pyspark.sql import types as T


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _schema(text: str) -> T.StructType:
    """Build a nullable StructType from ``"NAME type, ..."`` text."""
    fields = []
    for part in text.split(","):
        name, type_name = part.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


PRICE_PLAN = _schema(
    "PRICE_PLAN_KEY int, BUNDLE_GROUP string, PRICE_PLAN_NAME string, PRICE_PLAN_DESC string,"
    " MONTHLY_FEE double, LAUNCH_DATE_KEY date"
)
SUBSCRIBER = _schema(
    "SUBS_KEY bigint, BAN_KEY bigint, SUBS_ACTIVATION_DATE_KEY date, ACCOUNT_TYPE_KEY int,"
    " PREPAID_IND int, CURR_PRICE_PLAN_KEY int, SUBS_STATUS_CODE string, SEGMENT_NAME string"
)
SUBSCRIBER_HISTORY = _schema(
    "SUBS_KEY bigint, VALID_FROM date, VALID_TO date, BAN_KEY bigint, SUBS_ACTIVATION_DATE_KEY date,"
    " ACCOUNT_TYPE_KEY int, PREPAID_IND int, PRICE_PLAN_KEY int"
)
SNAPSHOT = _schema(
    "TIME_KEY date, SUBS_KEY bigint, BAN_KEY bigint, RTC_ACTIVE_IND int, DW_STATUS_KEY string"
)
USAGE = _schema(
    "LOAD_DATE date, CDR_ID bigint, CALL_START_TIME timestamp_ntz, SUBS_KEY bigint, BAN_KEY bigint,"
    " SRC string, CALL_TYPE_CODE string, ACTUAL_CALL_DURATION_SEC bigint, ROUNDED_DATA_VOLUME bigint,"
    " CALL_DIRECTION_IND int, COUNTED_CDR_IND int, CHARGE_AMT double"
)
CHARGE = _schema(
    "INVOICE_KEY bigint, LINE_NO int, SUBS_KEY bigint, BAN_KEY bigint, CREATION_DATE_KEY date,"
    " PERIOD_COVERAGE_START_DATE date, INVOICE_TYPE_KEY string, ACTIVITY_AMT double, CHARGE_DESC string"
)

# Stage and result tables.
SUBS_BASE = _schema(
    "TIME_KEY date, INFLOW_PERIOD date, ACCOUNT_TYPE_KEY int, PREPAID_IND int,"
    " CURR_PRICE_PLAN_KEY int, PP_GROUP_TYPE string, SUBS_KEY bigint, BAN_KEY bigint,"
    " RTC_ACTIVE_IND int, DW_STATUS_KEY string"
)
MEASURES = ("VOICE_DUR_MIN", "DATA_VLM_MB", "OUT_SMS_AMT", "OUT_MMS_AMT", "CHARGE_AMT")
SUBS_ACTIVITY = _schema(
    "PERIOD date, SUBS_KEY bigint, BAN_KEY bigint, VOICE_DUR_MIN double, DATA_VLM_MB double,"
    " OUT_SMS_AMT bigint, OUT_MMS_AMT bigint, CHARGE_AMT double, LOAD_DATE date"
)
LEDGER = _schema(
    "PERIOD date, SUBS_KEY bigint, BAN_KEY bigint, VOICE_DUR_MIN double, DATA_VLM_MB double,"
    " OUT_SMS_AMT bigint, OUT_MMS_AMT bigint, CHARGE_AMT double"
)
POST_CHARGE = _schema("TIME_KEY date, SUBS_KEY bigint, BAN_KEY bigint, CHARGE_AMT double")
DAILY_INC = _schema("period date, subs_key bigint, ban_key bigint, ind int")
RUN_HISTORY = _schema("RUN_DATE date, AS_OF date, SUBS_KEY bigint, BAN_KEY bigint, IDLE_DAYS int")

KEY = ("SUBS_KEY", "BAN_KEY")

# Raw table names as they are stored in a data folder.
RAW_TABLES = {
    "dim_price_plan": PRICE_PLAN,
    "dim_subscriber": SUBSCRIBER,
    "rtc_monthly": SNAPSHOT,
    "usage_cdr": USAGE,
    "fct_charge": CHARGE,
}
