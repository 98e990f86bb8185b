"""Rental listings analytics on Spark: from saved pages to a warehouse, reports and price models."""

from rentloom.errors import JobError, ValidationError
from rentloom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "JobError", "Settings", "ValidationError"]
