"""Window frame helpers used by the operators."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the frame to the entire partition, preserving the window's ordering."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
