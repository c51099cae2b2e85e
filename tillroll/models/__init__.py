"""Models trained on transactions: segmentation, forecasting, repeat purchases, recommendations and anomalies."""
