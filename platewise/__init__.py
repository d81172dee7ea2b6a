"""Analytics for food-delivery marketplaces on Apache Spark."""

from platewise.session import build_session
from platewise.sources.marketplace import Marketplace

__all__ = ["Marketplace", "build_session"]
