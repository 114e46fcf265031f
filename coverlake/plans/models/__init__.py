"""Scoring and prediction models trained on the book of business."""
