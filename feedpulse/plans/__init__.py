"""Scheduled jobs: operators composed with sinks and an explicit job clock.

Every ``run_*`` function takes a Spark session and the folder holding the input
tables and returns the job's result as a DataFrame. The clock (run date of the
daily jobs, wall-clock time of an alert run) comes from the session settings
described in :mod:`feedpulse.plans.schedule`, never from the machine clock.
"""
