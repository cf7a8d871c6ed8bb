"""Readers and writers: export lines, point files, labelled CSV, models and scores."""
