"""Models trained on historical jobs: failure risk, duration, workspace segments and volume."""
