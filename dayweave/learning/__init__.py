"""Statistical models: regression, forecasting, clustering and outlier scoring."""
