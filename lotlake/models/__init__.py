"""Models trained on the clean layer: rejection risk, laboratory profiles, forecasts and root cause analysis."""
