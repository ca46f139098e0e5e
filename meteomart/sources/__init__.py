"""Readers of the stored inputs and writers of the job tables."""
