"""Batch data-quality audit and guarded table loads for inventory and sales
data, built on Spark DataFrames."""
