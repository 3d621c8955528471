"""Spark ML models for churn prediction, customer segmentation, review sentiment and demand forecasting."""
