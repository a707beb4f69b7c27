"""Reports built from the operators: catalogue, words, telemetry and visits."""
