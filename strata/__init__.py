"""strata: find and describe segments in large tables of records, on Spark.

The package is organised by what a module does:

* ``strata.sources``    reading and writing tables, stored scalers and models
* ``strata.functions``  column expressions shared by the operators
* ``strata.operators``  DataFrame -> DataFrame building blocks (profile, clean,
                        features, sampling, scaling, clustering, evaluation)
* ``strata.plans``      the trip preset and the staged trip-segmentation job
* ``strata.streaming``  the same cleaning and labelling on arriving records
"""

__version__ = "0.1.0"
