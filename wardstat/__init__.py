"""wardstat: hospital patient-survey analytics on Spark.

Cleans delivered survey extracts, builds and audits a star schema, and
computes the dashboard's reports (KPIs, rankings, drill-downs, distributions
and correlations) as DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
