"""Spark ML models trained on the traffic feed."""
