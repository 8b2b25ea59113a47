"""Compositions of operators into the screen's phases and jobs."""
