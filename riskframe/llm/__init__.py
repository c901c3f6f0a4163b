"""Training-data preparation over large text corpora, as Spark jobs.

Deduplication, decontamination, quality scoring and rules, licence scans,
archive conversion, chat formatting and sequence packing. Operators take
DataFrames and column names; `riskframe.llm.jobs` applies them to a folder of
tables.
"""
