"""Streaming jobs: trips and hourly trip counts kept current from readings read as a stream."""

from odflow.streaming.trips import TripStream

__all__ = ["TripStream"]
