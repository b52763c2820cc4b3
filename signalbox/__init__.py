"""Signalbox turns event streams and change feeds into up-to-date tables with Spark."""

from signalbox.run import Run
from signalbox.session import build_session
from signalbox.sources.tables import Sources

__all__ = ["Run", "Sources", "build_session"]
