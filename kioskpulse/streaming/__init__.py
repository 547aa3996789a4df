"""Incremental versions of the asset rollup, the session table and the daily summary.

:class:`IncrementalJob` keeps all three current as extract runs land; see
:mod:`kioskpulse.streaming.incremental` for how each micro-batch is applied.
"""

from kioskpulse.streaming.incremental import IncrementalJob, Layout

__all__ = ["IncrementalJob", "Layout"]
