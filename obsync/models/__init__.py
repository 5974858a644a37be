"""Lightweight models trained on the observations for imputation and fault detection."""
