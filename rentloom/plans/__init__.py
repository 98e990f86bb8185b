"""Schedulable jobs: the end-to-end daily load and its individual stages."""
