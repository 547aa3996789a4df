"""Composed jobs: the daily load, the weekly forecast and the star-schema refresh."""
