"""Readers that parse raw files, response bodies and result sets into DataFrames."""
