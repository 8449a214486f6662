"""Composed plans: the transform graph, named queries over a table folder, and jobs."""
