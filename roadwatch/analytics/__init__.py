"""Batch analytics built on position reports and detection results."""
