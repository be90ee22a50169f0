"""Structured Streaming jobs that incrementally update profiles and labels as data arrives."""
