"""Models trained on ad delivery data: click-through rate prediction, spend forecasting and anomaly detection."""
