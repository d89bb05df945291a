"""The experiment lifecycle: registry, assignment, exposure, monitoring and analysis."""
