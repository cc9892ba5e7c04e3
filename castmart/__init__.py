"""A warehouse for periodic snapshots of a live-streaming platform, built on PySpark."""

from castmart.session import build_session
from castmart.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session"]
