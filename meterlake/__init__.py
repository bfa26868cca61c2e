"""Spark jobs for a multi-tenant IoT data lake: KPIs, change data capture, forecasts and anomaly alerts."""

__version__ = "0.1.0"
