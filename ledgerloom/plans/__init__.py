"""Whole jobs: reports, the mod load, the rate load and analyses over what they store."""
