"""Replay archived feeds as their original directories and topics so jobs can run against them."""

from millrace.replay.archive import Replay, read_table
from millrace.replay.deliveries import Deliveries

__all__ = ["Deliveries", "Replay", "read_table"]
