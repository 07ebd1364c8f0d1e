"""Readers: table folders, landed feed files (batch and stream), streaming logs."""
