"""Event-time analytics on Spark: windows, joins, watermarks, keyed state and geo jobs.

Every operator is a plain function from DataFrames to a DataFrame. Batch inputs are
planned by Catalyst; streaming forms live in :mod:`eventide.streaming`.
"""

from eventide.session import build_session, scratch_dir

__all__ = ["build_session", "scratch_dir"]
