"""kioskpulse: Spark jobs for a paid photo-kiosk business.

The package reads the kiosk app's landed session documents and the media
host's paged image listings, builds a typed session table with image
statistics, and derives daily summaries, forecasting metrics, a star schema,
data-quality tables and report rows from it.
"""

__version__ = "0.1.0"
