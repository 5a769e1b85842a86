"""Data quality: zero-tolerance tests, expectation suites and source monitors."""
