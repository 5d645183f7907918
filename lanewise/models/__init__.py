"""ML jobs trained on laboratory history: forecasting, journey clustering and anomaly detection."""
