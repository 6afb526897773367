"""Shift, payroll and job costing for field-service firms, on Spark."""

from fieldcost.settings import PayPolicy

__all__ = ["PayPolicy"]
