"""Email classification with Spark: ingestion, LLM annotation, training, scoring and labeling."""

__version__ = "0.1.0"
