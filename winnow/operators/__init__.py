"""Distributed operators: preparation, splitting, profiling, scaling, ranking, models, projections."""
