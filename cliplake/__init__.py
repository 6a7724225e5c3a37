"""Short-video trend analytics on Apache Spark: from raw feeds to forecasts and recommendations."""

__version__ = "0.1.0"
