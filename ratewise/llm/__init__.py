"""Training-data preparation: scoring, filtering, deduplicating, mixing,
sharding and tokenising large text corpora. Nothing outside this package
imports it."""
