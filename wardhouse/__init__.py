"""wardhouse: a dimensional warehouse for hospital encounter and claims data, built on Spark DataFrames.

The package stages raw clinical sources, profiles and checks them, maintains Type 1 and Type 2
dimensions and an accumulating-snapshot encounter fact, and answers cube, roll-up, drill, slice,
dice, pivot and report questions. Every job is a DataFrame plan that Catalyst optimises; nothing
is collected to the driver.
"""

__version__ = "0.1.0"
