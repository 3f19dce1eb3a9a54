"""matchmart: cleaning, star-schema building, quality checks and KPIs for tournament match
results, as distributed Spark DataFrame jobs."""

__version__ = "0.1.0"
