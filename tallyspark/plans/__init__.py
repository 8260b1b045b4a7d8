"""Spark jobs: one function per query, taking (spark, tables folder)."""
