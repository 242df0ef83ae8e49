"""Explicit schemas. Input schemas are never inferred, so an unexpected file cannot change a job's column types."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _field_with_comment(
    name: str, data_type: DataType, comment: str, nullable: bool = True
) -> StructField:
    return StructField(name, data_type, nullable, {"comment": comment})


INVENTORY_SCHEMA = StructType(
    [
        _field_with_comment(
            "dashboard_id",
            _STRING,
            "Identifies the dashboard; one row each",
            nullable=False,
        ),
        _field_with_comment(
            "creator_user_name",
            _STRING,
            "Address or application id of whoever created it",
        ),
        _field_with_comment("create_time", _TIMESTAMP, "When it was created"),
        _field_with_comment("update_time", _TIMESTAMP, "When it last changed"),
        _field_with_comment(
            "parent_path", _STRING, "Its folder; known from listings only"
        ),
        _field_with_comment(
            "lifecycle_status", _STRING, "ACTIVE, or TRASHED once thrown away"
        ),
        _field_with_comment(
            "workspace_name",
            _STRING,
            "Name its workspace had when the column was filled",
        ),
        _field_with_comment("workspace_id", LongType(), "Number of its workspace"),
        _field_with_comment(
            "workspace_environment", _STRING, "Tier told by the name of its workspace"
        ),
        _field_with_comment(
            "is_deprecated", BooleanType(), "Whether its workspace is being retired"
        ),
        _field_with_comment(
            "first_seen_date", DateType(), "UTC date of the run that inserted the row"
        ),
        _field_with_comment(
            "source",
            _STRING,
            "API_SEED if a listing inserted the row, AUDIT_LOG if a sync did",
        ),
        _field_with_comment(
            "seed_timestamp",
            _TIMESTAMP,
            "Time of the run that inserted the row; never updated",
        ),
    ]
)
INVENTORY_COLUMNS = tuple(INVENTORY_SCHEMA.names)

# Inventory columns that come from the workspace directory.
WORKSPACE_COLUMNS = (
    "workspace_name",
    "workspace_id",
    "workspace_environment",
    "is_deprecated",
)

AUDIT_LOG = _build_struct(
    event_id=_STRING,
    event_time=_TIMESTAMP,
    delivered_at=_TIMESTAMP,
    service_name=_STRING,
    action_name=_STRING,
    workspace_id=_STRING,
    request_params=MapType(_STRING, _STRING),
    user_identity=_build_struct(email=_STRING),
    user_agent=_STRING,
)

# Tracked audit events after flattening and type casting.
LANDED_EVENTS_SCHEMA = _build_struct(
    event_id=_STRING,
    event_time=_TIMESTAMP,
    event_date=DateType(),
    action_name=_STRING,
    dashboard_id=_STRING,
    user_email=_STRING,
    workspace_id=LongType(),
)

WORKSPACES_SCHEMA = _build_struct(
    workspace_id=_STRING, workspace_name=_STRING, workspace_url=_STRING, status=_STRING
)

LISTING_RESPONSES_SCHEMA = _build_struct(
    response_id=LongType(),
    host=_STRING,
    page_token=_STRING,
    requested_at=_TIMESTAMP,
    http_status=IntegerType(),
    retry_after=IntegerType(),
    body=_STRING,
)

RECORD_FILES_SCHEMA = _build_struct(file_path=_STRING, file_text=_STRING)

ALERT_RULES_SCHEMA = _build_struct(
    alert_name=_STRING,
    workspace_environment=_STRING,
    notify_mode=_STRING,
    notify_on_ok=BooleanType(),
    subscribers=ArrayType(_STRING),
    subject_template=_STRING,
    body_template=_STRING,
    alert_url=_STRING,
)

INPUT_SCHEMAS = {
    "audit_log": AUDIT_LOG,
    "workspaces": WORKSPACES_SCHEMA,
    "listing_responses": LISTING_RESPONSES_SCHEMA,
    "inventory": INVENTORY_SCHEMA,
    "inventory_earlier": INVENTORY_SCHEMA,
    "record_files": RECORD_FILES_SCHEMA,
    "alert_rules": ALERT_RULES_SCHEMA,
}
