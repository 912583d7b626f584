"""Typed table sources and sinks."""
