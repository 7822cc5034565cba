"""Batch jobs with caller-specified inputs and outputs.

Rerunning a job replaces its outputs with a new version; see `marketlens.sources.versions`.
"""
