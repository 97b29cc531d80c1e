"""Wind-turbine telemetry and failure prediction on PySpark."""

from vanewatch.session import build_session
from vanewatch.sources.lake import Lake

__all__ = ["Lake", "build_session"]
