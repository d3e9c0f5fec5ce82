"""Bike-share availability, location and weather pipelines on Apache Spark."""

from velotide.session import build_session
from velotide.sources.export import Export
from velotide.sources.landing import Landing
from velotide.sources.warehouse import Warehouse

__all__ = ["Export", "Landing", "Warehouse", "build_session"]
