"""Models trained and scored on Spark: yield forest, plot segments, price forecasts, isolation forest."""
