"""Models trained on outage and telemetry data."""
