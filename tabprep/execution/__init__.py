"""Shared Spark execution utilities: materialized intermediates, skew-aware joins and batch aggregation."""
