"""Pipelines: feed cleaning, the etl and mart stars, KPIs, quality checks and runnable jobs."""
