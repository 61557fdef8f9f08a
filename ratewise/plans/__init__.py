"""Multi-step plans composed from the operators: preparation, tuning, the full experiment."""
