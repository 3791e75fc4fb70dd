"""Affiliate publisher reporting on Apache Spark."""

from clickledger.rules import CORRECTED, LEGACY, Rules
from clickledger.sources.warehouse import Warehouse

__all__ = ["CORRECTED", "LEGACY", "Rules", "Warehouse"]
