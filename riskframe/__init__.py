"""riskframe: credit-risk analytics as Spark DataFrame jobs.

Profiles loan tables, rolls credit histories up to one row per applicant,
builds features that are identical at training and scoring time, trains and
compares MLlib classifiers, picks decision thresholds by business cost,
explains scores with Shapley values, places applicants against the
population and monitors drift, in batch and in Structured Streaming.
"""

__version__ = "0.1.0"
