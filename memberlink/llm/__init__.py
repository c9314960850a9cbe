"""Preparing text, web pages and vectors as training data for language models.

Near-duplicate search, personal-data removal, quality and toxicity scoring, page
text extraction, source mixing, token files and sequence packing, each as a Spark
job over a folder of Parquet tables. ``jobs`` holds the ready-made queries; the
other modules hold the operators with their full interfaces.
"""
