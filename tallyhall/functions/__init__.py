"""Scalar functions implemented as Spark column expressions."""
