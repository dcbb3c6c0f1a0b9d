"""tabletriage: sort, profile, clean and report on folders of business data files with Spark.

Sub-packages:
    functions  column expressions (roles, amounts, e-mail domains, number formats)
    operators  DataFrame -> DataFrame building blocks (cleaning, metrics, alerts, insights, categories)
    sources    landing-folder listing, readers by file type, and sinks for cleaned data and reports
    plans      ready-made jobs: business-table queries and the whole folder run
    streaming  incremental and streaming runs that keep their progress across restarts
"""

__version__ = "0.1.0"
