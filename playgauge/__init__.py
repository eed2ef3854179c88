"""Point-in-time gameplay features and ordinal models for learning-app event logs, built on Spark."""

__version__ = "0.1.0"
