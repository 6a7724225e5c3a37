"""Models trained and applied with Spark: virality, engagement tier, clusters, categories and forecasts."""
