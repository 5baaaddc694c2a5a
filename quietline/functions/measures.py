"""Usage measures of the daily roll-up and the activity test.

Counted usage is a record with ``COUNTED_CDR_IND = 1`` from any accepted source
but the charging-only one.  A NULL in a condition fails it, and a record that
fails a measure's condition adds 0 to it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quietline.params import CHARGE_ONLY_SOURCE

SECONDS_PER_MINUTE = 60
BYTES_PER_MB = 1024 * 1024
OUTGOING = 2


def _counted() -> Column:
    return (F.col("COUNTED_CDR_IND") == 1) & (F.col("SRC") != F.lit(CHARGE_ONLY_SOURCE))


def usage_measure_sums() -> list[Column]:
    """The five daily sums over usage records, in the stage-table column order."""
    counted = _counted()
    call_type = F.col("CALL_TYPE_CODE")
    duration = F.col("ACTUAL_CALL_DURATION_SEC")
    volume = F.col("ROUNDED_DATA_VOLUME")
    outgoing = F.col("CALL_DIRECTION_IND") == OUTGOING
    return [
        F.sum(
            F.when(counted & (call_type == "V") & (duration > 0), duration / SECONDS_PER_MINUTE)
            .otherwise(F.lit(0.0))
        ).alias("VOICE_DUR_MIN"),
        F.sum(
            F.when(counted & (call_type == "G") & (volume > 0), volume / BYTES_PER_MB)
            .otherwise(F.lit(0.0))
        ).alias("DATA_VLM_MB"),
        F.sum(F.when(counted & (call_type == "S") & outgoing, 1).otherwise(0)).alias("OUT_SMS_AMT"),
        F.sum(F.when(counted & (call_type == "M") & outgoing, 1).otherwise(0)).alias("OUT_MMS_AMT"),
        F.sum("CHARGE_AMT").alias("CHARGE_AMT"),
    ]


def activity_total(measure=F.col) -> Column:
    """Usage plus charge of a day, added as plain numbers in this order; NULL if any term is.

    ``measure`` gives the value of a measure by name, for days kept in an array.
    """
    return (
        measure("DATA_VLM_MB")
        + measure("VOICE_DUR_MIN")
        + measure("OUT_MMS_AMT")
        + measure("OUT_SMS_AMT")
        + measure("CHARGE_AMT")
    )


def usage_total() -> Column:
    """The four usage measures without charges."""
    return F.col("VOICE_DUR_MIN") + F.col("DATA_VLM_MB") + F.col("OUT_SMS_AMT") + F.col("OUT_MMS_AMT")


def is_active(total: Column | None = None) -> Column:
    """A day is active when its total is positive; a NULL or missing total is idle."""
    return F.coalesce((activity_total() if total is None else total) > 0, F.lit(False))
