"""Table operators: relational helpers, time series, change capture, geometry and checks."""
