"""Electricity and gas consumption for a city."""

__all__ = []
