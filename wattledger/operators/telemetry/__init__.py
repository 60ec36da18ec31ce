"""Turbine telemetry: convert irregular samples or historian responses to a 10-minute grid."""
