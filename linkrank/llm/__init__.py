"""Preparing text corpora for language-model training: near-copy removal,
personal data, language, quality and toxicity scores, mixing, sharding,
encoding and vector search, each as a Spark job over whole tables."""
