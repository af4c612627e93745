"""Vehicle id crosswalk between timing (car number) and telemetry (vehicle id).

Telemetry names a car ``<prefix>-<number padded to 3>-<suffix>``; the canonical
id of a car ends in ``-000``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed chassis prefix of the series' vehicle ids.
VEHICLE_PREFIX = "GR86"


def vehicle_number(vehicle_id: Column | str) -> Column:
    """Car number in the id's second ``-`` token when it is all ASCII digits, else 0."""
    vid = F.col(vehicle_id) if isinstance(vehicle_id, str) else vehicle_id
    token = F.split_part(vid, F.lit("-"), F.lit(2))
    return F.when(token.rlike(r"^[0-9]+$"), F.coalesce(token.try_cast("bigint"), F.lit(0))).otherwise(
        F.lit(0)
    ).cast("bigint")


def canonical_vehicle_id(number: Column | str, prefix: str = VEHICLE_PREFIX) -> Column:
    """``<prefix>-<number padded to at least 3 digits>-000``."""
    num = F.col(number) if isinstance(number, str) else number
    return F.format_string(f"{prefix}-%03d-000", num.cast("bigint"))
