"""Apache Spark jobs for price, claim and telemetry data from a fleet of power plants."""

from wattledger.session import build_session
from wattledger.settings import Settings

__all__ = ["Settings", "build_session"]
