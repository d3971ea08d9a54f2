"""Preparation of text corpora for language-model training: cleaning, deduplication,
sampling, extraction and serialisation of documents as Spark jobs."""
