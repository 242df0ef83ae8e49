"""Read-only reports on the inventory and its source feeds."""
