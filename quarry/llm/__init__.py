"""Preparing text corpora for language-model training, as whole-table Spark jobs."""
