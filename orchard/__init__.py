"""orchard: everyday data-science work expressed as Spark jobs.

Sales reporting, profiling and data-quality audits, reshaping, feature
engineering, model training and evaluation, text extraction and
classification, sentiment scoring, forecasting over many series,
state-transition analysis of event logs and incremental streaming ETL.

Every job is a plain function that builds a DataFrame plan; nothing is
collected to the driver except model-sized results (bin edges,
category lists, coefficients).
"""

__version__ = "0.1.0"
