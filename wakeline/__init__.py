"""Wakeline turns dirty, ever-growing vessel position feeds into analysis-ready Spark tables."""

__version__ = "0.1.0"
