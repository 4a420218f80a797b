"""Preparing text corpora for language-model training: filtering, language
identification, near-duplicate and passage removal, tokenizing, packing,
scoring and vector search, each as a Spark job over whole tables."""
