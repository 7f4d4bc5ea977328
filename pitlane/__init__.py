"""pitlane: motor-racing analytics on Spark.

Turns raw car telemetry, lap timing, weather, circuit and fantasy-league tables
into analysis-ready tables: smoothed cornering and braking loads per driver,
team scorecards per race weekend, tyre degradation per compound and value
rankings for fantasy picks, with data-quality checks on the results.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans the whole job and the same code runs on a
laptop or a cluster.
"""

__version__ = "0.1.0"
