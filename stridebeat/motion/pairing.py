"""Nearest-timestamp join between each consenting customer's trainer and phone readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stridebeat.lake.owners import rename_phone_join_keys
from stridebeat.motion.activity import AXES
from stridebeat.operators.frames import drop_nulls
from stridebeat.operators.joins import spread_join
from stridebeat.operators.timelines import join_nearest


def pair_nearest_readings(
    owners: DataFrame, phone: DataFrame, trainer: DataFrame, tolerance_ms: int = 250
) -> DataFrame:
    """Left-join each distinct trainer reading to its owner's nearest phone reading.

    Matches must be within `tolerance_ms`. Ties are broken by the earlier phone reading, then by
    ascending axis values with nulls last. `offset_ms` is the phone time minus the trainer time.
    """
    null_flags = {f"no_{axis}": col(axis).isNull() for axis in AXES}
    readings = drop_nulls(trainer, ["sensorreadingtime"]).distinct()
    paired = join_nearest(
        spread_join(readings, owners, ["serialnumber"]),
        rename_phone_join_keys(phone).withColumns(null_flags),
        key=["email"],
        position="sensorreadingtime",
        tolerance=tolerance_ms,
        tie_break=["sensorreadingtime", "no_x", "x", "no_y", "y", "no_z", "z"],
    )
    return paired.select(
        "email",
        "serialnumber",
        "sensorreadingtime",
        "distancefromobject",
        (col("nearest.sensorreadingtime") - col("sensorreadingtime")).alias(
            "offset_ms"
        ),
        *[f"nearest.{axis}" for axis in AXES],
    )
