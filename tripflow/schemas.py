"""Declared schemas of the trip tables, zone lookup and message envelope.

Raw files bind to these by position, so a reader never infers types.
"""

from __future__ import annotations

from pyspark.sql import types as T

GREEN_DDL = (
    "VendorID INT, lpep_pickup_datetime TIMESTAMP, lpep_dropoff_datetime TIMESTAMP, "
    "store_and_fwd_flag STRING, RatecodeID INT, PULocationID INT, DOLocationID INT, "
    "passenger_count INT, trip_distance DOUBLE, fare_amount DOUBLE, extra DOUBLE, mta_tax DOUBLE, "
    "tip_amount DOUBLE, tolls_amount DOUBLE, ehail_fee DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, payment_type INT, trip_type INT, congestion_surcharge DOUBLE"
)

YELLOW_DDL = (
    "VendorID INT, tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, "
    "passenger_count INT, trip_distance DOUBLE, RatecodeID INT, store_and_fwd_flag STRING, "
    "PULocationID INT, DOLocationID INT, payment_type INT, fare_amount DOUBLE, extra DOUBLE, "
    "mta_tax DOUBLE, tip_amount DOUBLE, tolls_amount DOUBLE, improvement_surcharge DOUBLE, "
    "total_amount DOUBLE, congestion_surcharge DOUBLE"
)

FHV_DDL = (
    "dispatching_base_num STRING, pickup_datetime TIMESTAMP, dropOff_datetime TIMESTAMP, "
    "PUlocationID INT, DOlocationID INT, SR_Flag STRING, Affiliated_base_number STRING"
)

HVFHV_DDL = (
    "hvfhs_license_num STRING, dispatching_base_num STRING, pickup_datetime TIMESTAMP, "
    "dropoff_datetime TIMESTAMP, PULocationID INT, DOLocationID INT, SR_Flag STRING"
)

ZONES_DDL = "LocationID INT, Borough STRING, Zone STRING, service_zone STRING"

ENVELOPE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)

PEOPLE_DDL = "batch_id INT, ID BIGINT, Name STRING, Age BIGINT, City STRING, Occupation STRING"


_TYPES = {
    "INT": T.IntegerType(), "BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "FLOAT": T.FloatType(),
    "STRING": T.StringType(), "TIMESTAMP": T.TimestampType(), "DATE": T.DateType(), "BINARY": T.BinaryType(),
}


def struct(ddl: str) -> T.StructType:
    """StructType from a flat 'name TYPE, ...' column list (no session needed)."""
    fields = []
    for item in ddl.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name.upper()], True))
    return T.StructType(fields)


GREEN = struct(GREEN_DDL)
YELLOW = struct(YELLOW_DDL)
FHV = struct(FHV_DDL)
HVFHV = struct(HVFHV_DDL)
ZONES = struct(ZONES_DDL)
ENVELOPE = struct(ENVELOPE_DDL)

SERVICE_SCHEMAS = {"yellow": YELLOW, "green": GREEN, "fhv": FHV, "hvfhv": HVFHV}

# Pickup and dropoff column of each trip table.
TRIP_TIMES = {
    "green": ("lpep_pickup_datetime", "lpep_dropoff_datetime"),
    "yellow": ("tpep_pickup_datetime", "tpep_dropoff_datetime"),
    "fhv": ("pickup_datetime", "dropOff_datetime"),
    "hvfhv": ("pickup_datetime", "dropoff_datetime"),
}

# The eight money columns of green and yellow trips (congestion surcharge aside).
MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]
