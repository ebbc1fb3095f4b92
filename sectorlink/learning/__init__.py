"""Spark ML models that predict codes from free text."""
