"""Preparation of text corpora for language-model training: scoring, token
output, deduplication, quality rules, packing and vector search, each as a
Spark job over whole tables.
"""
