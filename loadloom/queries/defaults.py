"""Default arguments shared by the built-in queries."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from loadloom.plans.dashboard import dashboard_range
from loadloom.runtime import shared_path
from loadloom.sources.warehouse import Warehouse

# The 30-minute range used by the dashboard queries.
DEFAULT_DASHBOARD_RANGE = dashboard_range(datetime(2025, 3, 10, 0, 10, tzinfo=UTC))

# The epoch second that a trace's first tick is rebased to: 2025-03-10 00:00:00 UTC.
BASE_TIME = 1_741_564_800


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared directory."""
    return Warehouse(spark, shared_path(spark, "warehouse"))
