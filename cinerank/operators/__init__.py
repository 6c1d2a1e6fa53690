"""Relational and model-building operators over DataFrames."""
