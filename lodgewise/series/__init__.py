"""Many-series time-series operators.  Each series is one floorplan's (or one
community's) weekly or monthly values; series are processed in parallel and
each series' length is bounded by the reporting span."""
