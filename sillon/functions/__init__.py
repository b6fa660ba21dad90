"""Column-level building blocks: formulas, calendars and rounding as Spark expressions."""
