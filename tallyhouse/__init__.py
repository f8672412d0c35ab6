"""Load raw sales exports into a snowflake schema and build reports with Apache Spark."""

from tallyhouse.session import build_session
from tallyhouse.sources.database import Database, open_database

__all__ = ["Database", "build_session", "open_database"]
