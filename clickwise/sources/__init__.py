"""Readers for the input tables and CSV files, and writers for outputs."""
from clickwise.sources.tables import TABLE_SCHEMAS, RawInputs, read_inputs, read_table

__all__ = ["TABLE_SCHEMAS", "RawInputs", "read_inputs", "read_table"]
