"""ML models for fraud, outliers, client segmentation, payment sequences and volume forecasting."""
