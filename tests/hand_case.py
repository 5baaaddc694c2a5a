"""A small hand-worked case: eleven subscribers, run date 2024-03-07, look-back 5.

Output days run 2024-02-26 to 03-02 and usage loads 02-27 to 03-02 are read.
Every row is made up for the test; each subscriber pins one rule (see EXPECTED).
"""

import datetime as dt

from pyspark.sql import types as T

from quietline.schemas import _schema

SNAPSHOT = _schema("TIME_KEY date, SUBS_KEY bigint, BAN_KEY bigint, RTC_ACTIVE_IND int, DW_STATUS_KEY string")
SUBSCRIBER = _schema(
    "SUBS_KEY bigint, BAN_KEY bigint, SUBS_ACTIVATION_DATE_KEY date, ACCOUNT_TYPE_KEY int,"
    " PREPAID_IND int, CURR_PRICE_PLAN_KEY int"
)
PRICE_PLAN = _schema("PRICE_PLAN_KEY int, BUNDLE_GROUP string")
USAGE = _schema(
    "LOAD_DATE date, CALL_START_TIME timestamp_ntz, SUBS_KEY bigint, BAN_KEY bigint, SRC string,"
    " CALL_TYPE_CODE string, ACTUAL_CALL_DURATION_SEC bigint, ROUNDED_DATA_VOLUME bigint,"
    " CALL_DIRECTION_IND int, COUNTED_CDR_IND int, CHARGE_AMT double"
)
CHARGES = _schema(
    "SUBS_KEY bigint, BAN_KEY bigint, CREATION_DATE_KEY date, PERIOD_COVERAGE_START_DATE date,"
    " INVOICE_TYPE_KEY string, ACTIVITY_AMT double"
)

SNAPSHOT_ROWS = """
2023-12-01,1,10,1,A
2023-12-01,2,10,1,S
2023-12-01,3,30,1,A
2023-12-01,4,40,0,A
2023-12-01,5,50,1,A
2023-12-01,6,60,1,A
2023-12-01,7,70,1,A
2023-12-01,8,80,1,C
2023-12-01,9,90,1,A
2024-01-01,10,100,1,A
2023-12-01,11,110,1,A
"""
SUBSCRIBER_ROWS = """
1,10,2022-05-17,1,1,1
2,10,2023-01-31,1,1,2
3,30,2020-02-29,2,0,1
4,40,2021-07-01,2,0,1
5,50,2021-07-02,1,1,1
6,60,2021-07-03,1,1,1
7,70,2021-07-04,1,1,1
8,80,2021-07-05,1,1,1
9,90,2021-07-06,1,1,99
10,100,2021-07-07,1,1,1
11,111,2021-07-08,1,1,1
"""
PRICE_PLAN_ROWS = """
1,BUNDLE
2,
"""
USAGE_ROWS = """
2024-02-28,2024-02-28T09:00:00,1,99,CHA,V,60,0,2,1,1
2024-02-28,2024-02-28T23:59:59,2,10,CHA,V,90,0,1,1,0
2024-02-29,2024-02-28T10:00:00,2,10,ROAM,V,30,0,2,1,0
2024-02-28,2024-02-28T10:00:00,3,30,PSA,V,60,0,2,1,
2024-02-29,2024-02-29T10:00:00,5,50,GPRS,G,0,1048576,2,1,-1
2024-03-01,2024-03-01T00:00:00,5,50,POST,S,0,0,2,1,0
2024-02-26,2024-02-26T10:00:00,6,60,CHA,V,60,0,2,1,0
2024-02-29,2024-02-27T10:00:00,6,60,CHA,M,0,0,2,1,0
2024-03-03,2024-03-02T10:00:00,6,60,CHA,V,60,0,2,1,0
2024-02-27,2024-02-27T10:00:00,7,70,CHR,V,600,0,2,1,0
2024-02-28,2024-02-28T10:00:00,7,70,CHA,S,0,0,1,1,0
2024-02-29,2024-02-29T10:00:00,7,70,CHA,M,0,0,2,0,0
2024-03-01,2024-03-01T10:00:00,7,70,XXX,V,60,0,2,1,5
2024-03-02,2024-03-02T10:00:00,7,70,CHR,V,0,0,2,0,2
"""
CHARGE_ROWS = """
4,40,2024-02-10,2024-02-15,B,20
4,40,2024-04-01,2024-02-20,BN,9
3,30,2024-03-01,2024-03-20,UB,62
1,10,2024-02-10,2024-02-10,XX,29
1,10,2024-01-31,2024-02-01,ET,29
1,10,2024-02-10,2024-01-31,B,31
1,10,2024-02-10,2024-04-01,B,30
"""

DAYS = [dt.date(2024, 2, 26) + dt.timedelta(days=i) for i in range(6)]
# ind per subscriber on 02-26 .. 03-02.
EXPECTED = {
    1: [1, 2, 3, 4, 5, 6],  # usage on another account ignored; each invoice filter drops a line
    2: [1, 2, 0, 1, 2, 3],  # reset, then restart at 1
    3: [1, 2, 3, 4, 0, 0],  # a NULL charge hides a call; proration covers the whole month
    4: [0, 0, 0, 0, 1, 2],  # an invoice alone is activity; leap February
    5: [1, 2, 3, 4, 0, 1],  # a refund cancels usage
    6: [1, 0, 1, 2, 3, 4],  # first day's load unread; late record counted, too-late one not
    7: [1, 2, 3, 4, 5, 0],  # charging-only source adds money only; direction, flag and source
}
# With run date 2024-03-06 the as-of day is March 1, so March is not spread.
EXPECTED_MARCH_FIRST_3 = [1, 2, 3, 4, 5, 6]


def _value(text: str, data_type):
    if text == "":
        return None
    if isinstance(data_type, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(data_type, T.TimestampNTZType):
        return dt.datetime.fromisoformat(text)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(data_type, T.DoubleType):
        return float(text)
    return text


def frame(spark, schema, text):
    rows = []
    for line in text.strip().splitlines():
        parts = line.split(",")
        rows.append(tuple(_value(p, f.dataType) for p, f in zip(parts, schema.fields)))
    return spark.createDataFrame(rows, schema)


def raw_tables(spark):
    from quietline.sources.tables import RawTables

    return RawTables(
        snapshot=frame(spark, SNAPSHOT, SNAPSHOT_ROWS),
        subscriber=frame(spark, SUBSCRIBER, SUBSCRIBER_ROWS),
        price_plan=frame(spark, PRICE_PLAN, PRICE_PLAN_ROWS),
        usage=frame(spark, USAGE, USAGE_ROWS),
        charges=frame(spark, CHARGES, CHARGE_ROWS),
    )
