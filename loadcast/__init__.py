"""Spark pipelines for residential electricity contracts and their hedged load forecast."""

from loadcast.plans.ingest import ingest_enrollments
from loadcast.plans.nightly import ingest_then_refresh
from loadcast.plans.refresh import refresh_forecast
from loadcast.session import build_session
from loadcast.sources.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "build_session",
    "ingest_enrollments",
    "ingest_then_refresh",
    "refresh_forecast",
]
