"""Preprocessing, model families, tuning, calibration and model persistence."""
