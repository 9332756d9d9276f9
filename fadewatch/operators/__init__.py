"""Reusable distributed operators: global order, ranking metrics, quantiles."""
