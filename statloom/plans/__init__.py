"""Execution helpers: lineage truncation, checked broadcasts and passes over numeric blocks."""
