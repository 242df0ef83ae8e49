"""Constants for the audit log, the workspace directory and the inventory."""

KEY = "dashboard_id"

# Audit actions. The first three modify a dashboard.
CREATE = "createDashboard"
UPDATE = "updateDashboard"
TRASH = "trashDashboard"
VIEW = "getDashboard"
CHANGE_ACTIONS = (CREATE, UPDATE, TRASH)

# Status of an active workspace in the workspace directory.
RUNNING = "RUNNING"

# Dashboard lifecycle statuses.
ACTIVE = "ACTIVE"
TRASHED = "TRASHED"

# The source that inserted an inventory row.
API_SEED = "API_SEED"
AUDIT_LOG = "AUDIT_LOG"

# Environment tiers. UNKNOWN is never stored: reports use it when a workspace lookup finds no match.
PRODUCTION = "Production"
TEST = "Test"
SIT = "SIT"
DEV = "Dev"
UNCLASSIFIED = "Unclassified"
UNKNOWN = "Unknown"
NAMED_TIERS = (PRODUCTION, TEST, SIT, DEV)

# Alert statuses.
OK = "OK"
TRIGGERED = "TRIGGERED"
