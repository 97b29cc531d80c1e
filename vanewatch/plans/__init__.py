"""The wind-turbine jobs, composed from operators, sources, streams and models."""
