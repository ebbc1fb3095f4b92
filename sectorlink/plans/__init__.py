"""Core classification logic, as functions that transform DataFrames and write to stores."""
