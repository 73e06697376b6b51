"""Preparation of text corpora for language-model training.

Selection, de-duplication, decontamination, token counts, encoding, archives
and shards, each as Spark jobs over a table of documents.
"""
