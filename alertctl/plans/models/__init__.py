"""Models that guide follow-up: risk scoring, forecasting, segmentation and anomaly detection."""
