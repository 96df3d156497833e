"""odflow: origin-destination analytics on road-sensor number-plate readings, built on Spark.

The package turns raw sensor readings into typed pings (bronze), cuts each vehicle's pings into
trips at long silences (silver), groups sensors into density zones and counts trips between zones
(gold). Around that sit data profiling, distribution summaries, time-of-day volumes, a study of
how the silence threshold changes the results, and a comparison of clustering methods.

Every operator is a function from DataFrames to a DataFrame, so the whole chain stays one lazy
Spark plan until a job writes or collects it.
"""

__version__ = "0.1.0"
