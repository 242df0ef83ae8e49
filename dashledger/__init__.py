"""Maintain a dashboard inventory across workspaces and report new dashboards, using Apache Spark."""

__version__ = "0.1.0"
