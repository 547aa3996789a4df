"""Sources and sinks: landed extracts, JSON snapshots and the warehouse table."""

from kioskpulse.sources.landed import Landed, day_range, good_page

__all__ = ["Landed", "day_range", "good_page"]
