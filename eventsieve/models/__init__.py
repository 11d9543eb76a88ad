"""Machine learning jobs on event data: classification, segmentation, forecasting and anomaly detection."""
