"""immogrid: a property-price surface built as Spark jobs.

Raw sale lines are cleaned and linked to cadastral parcels, aggregated on a
hierarchical hexagon grid with outlier trimming and recency weighting, and the
resulting surface prices any polygon, from a cadastral section to a country.
Everything is expressed with the DataFrame API; the few geometry steps that
need per-vertex loops run on Arrow batches inside Spark tasks.
"""

__all__ = ["session", "store"]
