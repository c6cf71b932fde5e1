"""Commercial analytics for pharmaceutical field sales, built on Spark."""

from rxbeat.session import build_session, size_shuffles
from rxbeat.settings import Settings
from rxbeat.sources.star import Star
from rxbeat.sources.store import Release

__all__ = ["Release", "Settings", "Star", "build_session", "size_shuffles"]
