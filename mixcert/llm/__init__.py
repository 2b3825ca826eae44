"""Operators for preparing text corpora for language-model training.

Every operator takes and returns DataFrames. Text is handled in Arrow batches
with NumPy where Spark's own functions cannot express the work; Spark does all
partitioning, joining and shuffling. Nothing outside this subpackage uses it.
"""
