"""Corpus and query operators: analysis, weighting, scoring, ranking, statistics."""
