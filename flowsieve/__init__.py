"""Leakage-aware preparation of labelled tables for machine learning, on Spark."""

from flowsieve.roles import RAW_FLOWS, STORED_FLOWS, ColumnRoles

__version__ = "0.2.0"
__all__ = ["RAW_FLOWS", "STORED_FLOWS", "ColumnRoles", "__version__"]
