"""Lineage, diagrams and change tracking for business-intelligence catalogs, on Apache Spark."""

from lineloom.operators.nodes import lineage_nodes
from lineloom.session import build_session
from lineloom.sources.catalog import Catalog, read_catalog
from lineloom.sources.tables import read_table, stream_table

__all__ = [
    "Catalog",
    "build_session",
    "lineage_nodes",
    "read_catalog",
    "read_table",
    "stream_table",
]
