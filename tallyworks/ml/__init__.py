"""Features, models and metrics: classification, regression, clustering and recommendation."""
