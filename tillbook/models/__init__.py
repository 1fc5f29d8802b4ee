"""Models trained on trusted sales data: segmentation, scoring, recommendations and forecasting."""
