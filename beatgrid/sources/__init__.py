"""Schemas, readers and writers."""

from beatgrid.sources.landing import read_bronze, read_responses, read_table_dir
from beatgrid.sources import schemas

__all__ = ["read_bronze", "read_responses", "read_table_dir", "schemas"]
