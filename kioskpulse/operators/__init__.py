"""DataFrame operators: session shaping, asset matching, metrics, quality, forecasting and reports."""
