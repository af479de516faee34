"""tickframe: daily market bars to forecasting datasets, as Spark DataFrame operators.

The library turns raw per-ticker price files into a clean bar panel, computes
trend, momentum, volatility and volume indicators per ticker, attaches
clipped next-day log-return labels, scales features robustly and cuts
lookback-window samples with train / validation / test splits. It also
profiles tables, evaluates scored forecasts and processes a live vendor feed
of bar snapshots with Structured Streaming.

Every operator is a lazy ``DataFrame -> DataFrame`` function so Catalyst can
push filters into scans, prune columns and share shuffles between steps.
"""

from tickframe.constants import BAR_COLUMNS, FEATURE_COLUMNS, INDICATOR_COLUMNS

__all__ = ["BAR_COLUMNS", "FEATURE_COLUMNS", "INDICATOR_COLUMNS"]
