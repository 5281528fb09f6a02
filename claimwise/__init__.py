"""claimwise: Spark jobs for insurance claims, policies and customers.

The package lands raw extracts, keeps the current version of every record,
derives customer age and policy duration, builds the wide claims table,
publishes and registers processed tables, and runs the reporting, data
quality, streaming and modelling jobs that read them.
"""

__version__ = "0.1.0"
