"""Batch jobs, grouped by domain.

Each job takes a SparkSession and the input table directory, and returns a DataFrame. A companion
function implements the transformation on DataFrames, for inputs from other sources. Jobs that
write output take an ``output_dir`` and default to a scratch directory.
"""
