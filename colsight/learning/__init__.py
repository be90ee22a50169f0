"""Spark ML models for supervised semantic type classification and unsupervised column clustering."""
