"""DataFrame-to-DataFrame operators.

Every operator takes DataFrames with the declared log schemas (extra columns are
ignored) and explicit dates or clocks, and returns a lazy DataFrame. None of them
collects data to the driver.
"""
