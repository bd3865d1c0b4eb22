"""Declared schemas of every table the library reads, and how the raw tables nest in the feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
UTC_TIME = TimestampNTZType()

# Nested feed fields that the raw tables store unflattened, as JSON strings.
JSON_COLUMNS = ("instruments", "linkedEvents", "sentNotifications")


def make_schema(**types: DataType) -> StructType:
    """Build a schema of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A named table with a fixed schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return self.schema.fieldNames()


@dataclass(frozen=True, eq=False, kw_only=True)
class RawTable(Table):
    """A warehouse table that holds one nesting level of a feed, with timestamps left unparsed.

    Attributes:
        feed: The source feed.
        main_time: The event-time column.
        key_field: The required feed field that supplies the key; None if the feed sends no key.
        parent: The parent table. Its key is a foreign key column in this table.
        list_field: The array field in the parent record that holds these rows.
        position: The column name for a row's zero-based index in its array.
        keyed: False if the key identifies a group of rows rather than a single row.
    """

    feed: str
    main_time: str
    key_field: str | None = None
    parent: RawTable | None = None
    list_field: str | None = None
    position: str = "record_pos"
    keyed: bool = True

    @property
    def key(self) -> str:
        """The merge key column that loads use to replace rows."""
        return self.columns[0]

    @property
    def levels(self) -> tuple[RawTable, ...]:
        """The tables from the feed's top level down to this one."""
        return (*self.parent.levels, self) if self.parent else (self,)

    @property
    def positions(self) -> list[str]:
        """The position columns that locate a row within a response."""
        return [level.position for level in self.levels]

    @property
    def time_columns(self) -> list[str]:
        """The string columns that hold timestamps."""
        return [
            name
            for name in self.columns
            if name.endswith("Time") or name == self.main_time
        ]

    @property
    def json_columns(self) -> list[str]:
        """The string columns that hold JSON."""
        return [name for name in self.columns if name in JSON_COLUMNS]


# Raw tables. Column names match the feed field names.
FLARES = RawTable(
    "raw_flr",
    make_schema(
        flrID=TEXT,
        catalog=TEXT,
        instruments=TEXT,
        beginTime=TEXT,
        peakTime=TEXT,
        endTime=TEXT,
        classType=TEXT,
        sourceLocation=TEXT,
        activeRegionNum=BIGINT,
        note=TEXT,
        submissionTime=TEXT,
        versionId=INT,
        link=TEXT,
        linkedEvents=TEXT,
        sentNotifications=TEXT,
    ),
    feed="FLR",
    main_time="peakTime",
    key_field="flrID",
)

CMES = RawTable(
    "raw_cme",
    make_schema(
        activityID=TEXT,
        catalog=TEXT,
        startTime=TEXT,
        instruments=TEXT,
        sourceLocation=TEXT,
        activeRegionNum=BIGINT,
        note=TEXT,
        submissionTime=TEXT,
        versionId=INT,
        link=TEXT,
        linkedEvents=TEXT,
        sentNotifications=TEXT,
    ),
    feed="CME",
    main_time="startTime",
    key_field="activityID",
)

ANALYSES = RawTable(
    "raw_cme_analyses",
    make_schema(
        analysis_link=TEXT,
        activityID=TEXT,
        isMostAccurate=BOOLEAN,
        time21_5=TEXT,
        latitude=DOUBLE,
        longitude=DOUBLE,
        halfAngle=DOUBLE,
        speed=DOUBLE,
        type=TEXT,
        featureCode=TEXT,
        imageType=TEXT,
        measurementTechnique=TEXT,
        note=TEXT,
        levelOfData=DOUBLE,
        tilt=DOUBLE,
        minorHalfWidth=DOUBLE,
        speedMeasuredAtHeight=DOUBLE,
        submissionTime=TEXT,
    ),
    feed="CME",
    main_time="time21_5",
    key_field="link",
    parent=CMES,
    list_field="cmeAnalyses",
    position="analysis_pos",
)

MODEL_RUNS = RawTable(
    "raw_cme_enlil",
    make_schema(
        enlil_link=TEXT,
        analysis_link=TEXT,
        modelCompletionTime=TEXT,
        au=DOUBLE,
        estimatedShockArrivalTime=TEXT,
        estimatedDuration=DOUBLE,
        rmin_re=DOUBLE,
        kp_18=DOUBLE,
        kp_90=DOUBLE,
        kp_135=DOUBLE,
        kp_180=DOUBLE,
        isEarthGB=BOOLEAN,
        isEarthMinorImpact=BOOLEAN,
    ),
    feed="CME",
    main_time="modelCompletionTime",
    key_field="link",
    parent=ANALYSES,
    list_field="enlilList",
    position="run_pos",
)

IMPACTS = RawTable(
    "raw_cme_impacts",
    make_schema(
        enlil_link=TEXT,
        location=TEXT,
        arrivalTime=TEXT,
        isGlancingBlow=BOOLEAN,
        isMinorImpact=BOOLEAN,
    ),
    feed="CME",
    main_time="arrivalTime",
    parent=MODEL_RUNS,
    list_field="impactList",
    position="impact_pos",
    keyed=False,
)

STORMS = RawTable(
    "raw_gst",
    make_schema(
        gstID=TEXT,
        startTime=TEXT,
        link=TEXT,
        linkedEvents=TEXT,
        submissionTime=TEXT,
        versionId=INT,
        sentNotifications=TEXT,
    ),
    feed="GST",
    main_time="startTime",
    key_field="gstID",
)

KP_READINGS = RawTable(
    "raw_gst_kp_index",
    make_schema(kp_id=TEXT, gstID=TEXT, observedTime=TEXT, kpIndex=DOUBLE, source=TEXT),
    feed="GST",
    main_time="observedTime",
    parent=STORMS,
    list_field="allKpIndex",
    position="reading_pos",
)

# Each feed's tables, ordered from parent to child.
FEEDS = {"FLR": FLARES.levels, "CME": IMPACTS.levels, "GST": KP_READINGS.levels}
RAW_TABLES = tuple(table for tables in FEEDS.values() for table in tables)
EVENT_TABLES = (FLARES, CMES, STORMS)

# One row per API response. response_id defines the load order.
FEED_RESPONSES = Table(
    "feed_responses",
    make_schema(
        response_id=BIGINT,
        feed=TEXT,
        fetched_at=UTC_TIME,
        start_date=DATE,
        end_date=DATE,
        http_status=INT,
        body=TEXT,
    ),
)

# Responses from refetching older dates. They are reconciled against the warehouse, not loaded.
BACKFILL_RESPONSES = Table("backfill_responses", FEED_RESPONSES.schema)

# A published event. event_time is a string, so that old entries are preserved exactly as written.
EVENT = make_schema(
    event_id=TEXT,
    event_type=TEXT,
    event_time=TEXT,
    description=TEXT,
    severity_score=DOUBLE,
)
EVENT_COLUMNS = tuple(EVENT.fieldNames())

# An archive stored as rows. entry_no is the entry's position in the archive.
ARCHIVE_EVENTS = Table(
    "archive_events", StructType([*make_schema(entry_no=BIGINT), *EVENT])
)

# An archive stored as JSON documents. file_id defines the read order.
ARCHIVE_FILES = Table(
    "archive_files", make_schema(file_id=BIGINT, file_name=TEXT, content=TEXT)
)

# One row per delivered poll of the live Kp feed. Rows with the same poll_id are duplicates.
LIVE_POLLS = Table(
    "live_kp",
    make_schema(
        poll_id=BIGINT,
        polled_at=UTC_TIME,
        observed_time=UTC_TIME,
        kp_index=DOUBLE,
        source=TEXT,
        storm_scales=TEXT,
    ),
)
