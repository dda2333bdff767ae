"""Ticker news collection, sentiment scoring and reporting on Apache Spark."""
