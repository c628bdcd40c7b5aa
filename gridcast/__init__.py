"""Qualifying forecasts for motor racing on Spark: from timing feeds to features, models and pole picks."""

__version__ = "0.1.0"
