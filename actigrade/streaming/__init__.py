"""Structured Streaming jobs that apply the batch operators to incoming files and resume after restarts."""
