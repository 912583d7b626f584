"""Distributed building blocks used by the jobs."""
