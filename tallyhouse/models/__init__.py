"""Segmentation, recommendation and forecasting models trained on the stored tables."""
