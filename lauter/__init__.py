"""Spark jobs that load paginated web listings through raw, bronze, silver and gold layers."""

from lauter.lake import BREWERIES, Dataset, Lake, Policy
from lauter.session import build_session

__all__ = ["BREWERIES", "Dataset", "Lake", "Policy", "build_session"]
