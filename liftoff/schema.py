"""Declarative description of the launch data: the landed feed, the flat
record, the six star-schema tables and the status sets.

Projections, casts, validation rules and table DDL are all derived from the
specs below, so a column is described exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Records per page of the upstream listing; page n holds records
# n*100+1 .. n*100+100.
PAGE_SIZE = 100
# Seconds a crawl pauses after each request.
REQUEST_PAUSE = 280

# Status ids with a meaning for the reports: 3 succeeded, 4 and 7 failed;
# together they are the "flown" launches.
SUCCESS_STATUSES = (3,)
FAILED_STATUSES = (4, 7)
FLOWN_STATUSES = SUCCESS_STATUSES + FAILED_STATUSES

# Length limit applied to ordinary text columns (VARCHAR(255)).
TEXT_LIMIT = 255

_STATUS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)
_ROCKET = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField(
            "configuration",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("full_name", T.StringType()),
                    T.StructField("family", T.StringType()),
                    T.StructField("variant", T.StringType()),
                ]
            ),
        ),
    ]
)
_MISSION = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("orbit", T.StructType([T.StructField("name", T.StringType())])),
    ]
)
_PAD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("id", T.StringType()),
                    T.StructField("name", T.StringType()),
                    T.StructField("country_code", T.StringType()),
                    T.StructField("total_launch_count", T.StringType()),
                    T.StructField("total_landing_count", T.StringType()),
                ]
            ),
        ),
    ]
)

# One upstream launch record as delivered: every leaf is text.
RECORD = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("net", T.StringType()),
        T.StructField("last_updated", T.StringType()),
        T.StructField("status", _STATUS),
        T.StructField("rocket", _ROCKET),
        T.StructField("mission", _MISSION),
        T.StructField("pad", _PAD),
    ]
)
RECORD_FIELDS = [f.name for f in RECORD.fields]

# One page envelope of the listing, as landed in a JSON file.
PAGE = T.StructType(
    [
        T.StructField("count", T.LongType()),
        T.StructField("next", T.StringType()),
        T.StructField("results", T.ArrayType(RECORD)),
    ]
)

# One row per record of a landed page (the exploded feed).
FEED = T.StructType(
    [
        T.StructField("page_no", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
    + RECORD.fields
)

# One row per page file landing.
PAGE_LOG = T.StructType(
    [
        T.StructField("page_no", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("request_url", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("count", T.LongType()),
        T.StructField("next", T.StringType()),
    ]
)

# Field kinds of the flat record: how text is converted.
TEXT, INT, FLOAT, TIMESTAMP = "text", "int", "float", "timestamp"

_SPARK_TYPES = {
    TEXT: T.StringType(),
    INT: T.IntegerType(),
    FLOAT: T.FloatType(),
    TIMESTAMP: T.TimestampNTZType(),
}


@dataclass(frozen=True)
class Field:
    """One column of the flat record: where it comes from and how it is typed."""

    name: str
    path: str
    kind: str
    limit: int | None = None  # text length limit, None for unbounded text

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.kind]


# The flat record, in output order. Paths are relative to one record.
FIELDS: tuple[Field, ...] = (
    Field("api_id", "id", TEXT),
    Field("launch_name", "name", TEXT, TEXT_LIMIT),
    Field("launch_time", "net", TIMESTAMP),
    Field("last_updated_api", "last_updated", TIMESTAMP),
    Field("status_id", "status.id", INT),
    Field("status_name", "status.name", TEXT, TEXT_LIMIT),
    Field("status_description", "status.description", TEXT),
    Field("rocket_id", "rocket.id", INT),
    Field("rocket_config_id", "rocket.configuration.id", INT),
    Field("rocket_name", "rocket.configuration.full_name", TEXT, TEXT_LIMIT),
    Field("rocket_family", "rocket.configuration.family", TEXT, TEXT_LIMIT),
    Field("rocket_variant", "rocket.configuration.variant", TEXT, TEXT_LIMIT),
    Field("mission_id", "mission.id", INT),
    Field("mission_name", "mission.name", TEXT, TEXT_LIMIT),
    Field("type", "mission.type", TEXT, TEXT_LIMIT),
    Field("orbit_name", "mission.orbit.name", TEXT, TEXT_LIMIT),
    Field("mission_description", "mission.description", TEXT),
    Field("pad_id", "pad.id", INT),
    Field("pad_name", "pad.name", TEXT, TEXT_LIMIT),
    Field("latitude", "pad.latitude", FLOAT),
    Field("longitude", "pad.longitude", FLOAT),
    Field("location_id", "pad.location.id", INT),
    Field("location_name", "pad.location.name", TEXT, TEXT_LIMIT),
    Field("country_code", "pad.location.country_code", TEXT, 5),
    Field("total_launch_count", "pad.location.total_launch_count", INT),
    Field("total_landing_count", "pad.location.total_landing_count", INT),
)
FIELD_BY_NAME = {f.name: f for f in FIELDS}

# Keys that must be present for a record to load.
REQUIRED_KEYS = ("rocket_id", "pad_id", "location_id", "status_id")

# Columns that identify a record in arrival order.
ARRIVAL = ("page_no", "pos")


@dataclass(frozen=True)
class Table:
    """A star-schema table: key, columns and their SQL types."""

    name: str
    key: str
    columns: tuple[str, ...]  # key first
    sql_types: dict[str, str] = field(default_factory=dict)

    def ddl_columns(self) -> str:
        return ", ".join(f"{c} {self.sql_types[c]}" for c in self.columns)

    def spark_schema(self) -> T.StructType:
        return T.StructType.fromDDL(
            ", ".join(f"{c} {_plain_type(self.sql_types[c])}" for c in self.columns)
        )


def _plain_type(sql_type: str) -> str:
    return "STRING" if sql_type.startswith("VARCHAR") else sql_type


def _sql_type(name: str) -> str:
    f = FIELD_BY_NAME[name]
    if f.kind == TEXT:
        return f"VARCHAR({f.limit})" if f.limit else "STRING"
    return {INT: "INT", FLOAT: "FLOAT", TIMESTAMP: "TIMESTAMP_NTZ"}[f.kind]


def _table(name: str, key: str, *columns: str, **extra: str) -> Table:
    cols = (key,) + columns
    types = {c: extra.get(c) or _sql_type(c) for c in cols}
    return Table(name, key, cols, types)


ROCKET = _table("rocket", "rocket_id", "rocket_config_id", "rocket_name", "rocket_family", "rocket_variant")
MISSION = _table("mission", "mission_id", "mission_name", "type", "orbit_name", "mission_description")
LOCATION = _table(
    "location", "location_id", "location_name", "country_code", "total_launch_count", "total_landing_count"
)
PAD = _table("pad", "pad_id", "location_id", "pad_name", "latitude", "longitude")
STATUS = _table("status", "status_id", "status_name", "status_description")
LAUNCH = Table(
    "launch",
    "launch_id",
    (
        "launch_id",
        "launch_name",
        "rocket_id",
        "mission_id",
        "location_id",
        "pad_id",
        "status_id",
        "launch_time",
        "last_updated_api",
        "last_updated_db",
    ),
    {
        "launch_id": "BIGINT",
        "launch_name": "VARCHAR(255)",
        "rocket_id": "INT",
        "mission_id": "INT",
        "location_id": "INT",
        "pad_id": "INT",
        "status_id": "INT",
        "launch_time": "TIMESTAMP_NTZ",
        "last_updated_api": "TIMESTAMP_NTZ",
        "last_updated_db": "TIMESTAMP_NTZ",
    },
)

# Dimensions in load order, then the fact.
DIMENSIONS: tuple[Table, ...] = (ROCKET, MISSION, LOCATION, PAD, STATUS)
TABLES: tuple[Table, ...] = DIMENSIONS + (LAUNCH,)
TABLE_BY_NAME = {t.name: t for t in TABLES}

# Foreign keys of the launch table: column -> dimension. Deleting a mission
# sets the launch's key to NULL; the other dimensions refuse deletion while
# referenced.
FOREIGN_KEYS = {
    "rocket_id": ROCKET,
    "mission_id": MISSION,
    "location_id": LOCATION,
    "pad_id": PAD,
    "status_id": STATUS,
}
SET_NULL_ON_DELETE = ("mission_id",)

# The fact's columns that come straight from the record.
LAUNCH_RECORD_COLUMNS = LAUNCH.columns[1:-1]

# The two stored views.
LEADING_COUNTRY_VIEW = "leading_country_per_year_vw"
FAMILY_STATS_VIEW = "rocket_family_stats_vw"

# The wide launch table: the launch, then the attributes of each of its keys.
WIDE_COLUMNS = (
    "launch_id", "launch_name", "launch_time", "year",
    "status_id", "status_name",
    "rocket_id", "rocket_config_id", "rocket_name", "rocket_family", "rocket_variant",
    "mission_id", "mission_name", "type", "orbit_name",
    "location_id", "location_name", "country_code",
    "pad_id", "pad_name", "latitude", "longitude",
)
