"""Exploratory analysis of a film dataset: missing values, outliers and correlations with gross revenue."""
