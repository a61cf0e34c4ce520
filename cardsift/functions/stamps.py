"""Audit timestamps."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def current_timestamp_literal() -> Column:
    """Return the current time as a literal. Unlike ``current_timestamp``, it is constant across actions."""
    return lit(datetime.now(UTC))
