"""dugout: a Spark-native feature and model pipeline for baseball win probability.

Raw feed tables (schedules, lineups, per-player game logs, roster snapshots, a listing of
landed files) become typed base tables; per-entity histories give pre-game features that use
only earlier games; features are paired home-minus-away into datasets, split by time, and fed
to a two-stage stacked classifier. Every step is a DataFrame transformation, so the same code
runs on a laptop session and on a large cluster.
"""

__version__ = "0.1.0"
