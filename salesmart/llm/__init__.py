"""Preparation of text corpora for language-model training: language
identification, quality and privacy scans, deduplication, mixing and
tokenization, each as a Spark job over a table of documents."""
