"""Declared sources, how they are read, and how models are published."""

from tagmart.sources.schemas import SOURCE_SCHEMAS, declared_schema
from tagmart.sources.reader import read_source

__all__ = ["SOURCE_SCHEMAS", "declared_schema", "read_source"]
