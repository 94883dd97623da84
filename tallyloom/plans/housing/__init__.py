"""Cleaning pipeline for property sales records."""
