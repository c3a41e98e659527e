"""Models trained on event data: volume forecasting, usage segmentation and churn risk."""
