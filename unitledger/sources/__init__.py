"""Readers for the register tables and the feeds that change them."""

from unitledger.sources.register import Register, read_register, read_table, table_path

__all__ = ["Register", "read_register", "read_table", "table_path"]
