"""Analytics for the financial close: variances, profiling, forecasts and anomaly detection."""
