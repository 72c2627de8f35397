"""Readers of saved inputs and the folder of stored tables."""

from quaystar.sources.inputs import read_payload_files, read_source
from quaystar.sources.warehouse import ConstraintViolation, Warehouse

__all__ = ["read_source", "read_payload_files", "Warehouse", "ConstraintViolation"]
