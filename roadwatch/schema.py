"""Explicit schemas for the input tables and the three results. Schemas are never inferred."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

INT = IntegerType()
LONG = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas` followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


# A position report, in the field order of the text feed.
REPORT_SCHEMA = build_schema(
    time_s=INT, vid=LONG, spd=INT, xway=INT, lane=INT, dir=INT, seg=INT, pos=INT
)
RECEIVED_REPORT_SCHEMA = build_schema(REPORT_SCHEMA, received_s=INT)

TABLE_SCHEMAS = {
    "position_reports": RECEIVED_REPORT_SCHEMA,
    "report_lines": build_schema(
        line_id=LONG, file_name=TEXT, received_s=INT, raw_line=TEXT
    ),
    "registrations": build_schema(
        registration_id=LONG,
        vid=LONG,
        valid_from_s=INT,
        keeper_id=LONG,
        plate=TEXT,
        vehicle_class=TEXT,
    ),
    "incident_log": build_schema(
        entry_id=LONG,
        logged_s=INT,
        xway=INT,
        dir=INT,
        seg=INT,
        vid=LONG,
        kind=TEXT,
        note=TEXT,
    ),
    "limit_changes": build_schema(
        change_id=LONG,
        xway=INT,
        dir=INT,
        seg=INT,
        from_s=INT,
        limit_mph=INT,
        reason=TEXT,
    ),
    "control_zones": build_schema(
        zone_id=LONG, zone_name=TEXT, seg_lo=INT, seg_hi=INT, limit_mph=INT
    ),
}

# The three result schemas, in CSV column order, and a mapping from file name to schema.
SPEED_FINE_SCHEMA = build_schema(
    time_s=INT, vid=LONG, xway=INT, seg=INT, dir=INT, spd=INT
)
ACCIDENT_SCHEMA = build_schema(
    time1=INT, time2=INT, vid=LONG, xway=INT, seg=INT, dir=INT, pos=INT
)
AVG_SPEED_FINE_SCHEMA = build_schema(
    time1=INT, time2=INT, vid=LONG, xway=INT, dir=INT, avg_spd=INT
)
RESULT_SCHEMAS = {
    "speedfines": SPEED_FINE_SCHEMA,
    "accidents": ACCIDENT_SCHEMA,
    "avgspeedfines": AVG_SPEED_FINE_SCHEMA,
}

# Unified schema that can hold a row from any of the three results.
COMBINED_RESULT_SCHEMA = build_schema(
    result_name=TEXT,
    time1=INT,
    time2=INT,
    vid=LONG,
    xway=INT,
    seg=INT,
    dir=INT,
    pos=INT,
    mph=INT,
)

CARRIAGEWAY_KEYS = ("xway", "dir")
SEGMENT_KEYS = ("xway", "dir", "seg")
